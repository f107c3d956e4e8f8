WITH days AS (
    SELECT product_id, order_date, arg_max(category, order_id) AS category
    FROM fact_orders
    GROUP BY product_id, order_date
),
starts AS (
    SELECT * FROM days
    QUALIFY category IS DISTINCT FROM
        lag(category) OVER (PARTITION BY product_id ORDER BY order_date)
)
SELECT product_id, order_date AS valid_from,
       lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS valid_to, category
FROM starts
