WITH medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM fact_orders
    GROUP BY product_id
)
SELECT order_id, product_id, unit_price, median_price
FROM fact_orders
JOIN medians USING (product_id)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
