SELECT store_id, count(*) AS held_orders, count(amount) AS priced_orders,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS held_revenue
FROM (
    SELECT store_id, quantity * unit_price::DECIMAL(25, 2) AS amount
    FROM checked_rows(raw_rows)
    ANTI JOIN fact_orders USING (order_id)
    WHERE order_id <> ''
    QUALIFY NOT bool_or(reasons = '') OVER (PARTITION BY order_id)
        AND row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC, line_no DESC) = 1
)
GROUP BY store_id
