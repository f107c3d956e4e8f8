WITH products AS (
    SELECT product_id, last(category ORDER BY order_date, order_id) AS category,
           count(*) AS orders, count(DISTINCT store_id) AS stores, sum(quantity)::BIGINT AS units,
           sum(revenue) AS revenue, sum(margin) AS margin
    FROM measured(fact_orders)
    GROUP BY product_id
)
SELECT row_number() OVER ranking AS revenue_rank, *,
       (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM products
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
