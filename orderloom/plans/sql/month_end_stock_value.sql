WITH periods AS (
    SELECT *, lead(order_date, 1, DATE 'infinity')
                  OVER (PARTITION BY store_id, product_id ORDER BY order_date) AS next_date
    FROM readings
)
SELECT store_id, month_end, count(*) AS products, sum(inventory_on_hand)::BIGINT AS stock_units,
       sum(inventory_on_hand * unit_cost::DECIMAL(25, 2)) AS stock_value,
       count(*) FILTER (is_low) AS reorder_items
FROM (SELECT DISTINCT last_day(order_date) AS month_end FROM fact_orders)
JOIN periods ON order_date <= month_end AND month_end < next_date
GROUP BY store_id, month_end
