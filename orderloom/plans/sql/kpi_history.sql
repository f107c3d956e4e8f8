WITH periods AS (
    SELECT *, lead(load_id) OVER (PARTITION BY order_id ORDER BY state_no) AS replaced_by
    FROM states(order_updates)
),
entries AS (
    SELECT load_id AS moment, 1 AS sign, * FROM periods
    UNION ALL
    SELECT replaced_by, -1, * FROM periods WHERE replaced_by IS NOT NULL
)
SELECT moment AS load_id,
       (sum(sum(sign)) OVER so_far)::BIGINT AS order_count,
       sum(sum(if(sign > 0, revenue, -revenue))) OVER so_far AS gross_revenue,
       sum(sum(if(sign > 0, margin, -margin))) OVER so_far AS gross_margin,
       (sum(sum(if(inventory_on_hand <= reorder_level, sign, 0))) OVER so_far)::BIGINT
           AS low_stock_lines,
       round((sum(sum(sign * fulfillment_days)) OVER so_far)::DOUBLE / order_count * 100) / 100
           AS average_fulfillment_days
FROM entries
GROUP BY moment
WINDOW so_far AS (ORDER BY moment NULLS FIRST)
QUALIFY moment IS NOT NULL
