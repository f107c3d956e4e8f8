SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY sum(revenue) DESC, product_id))::INTEGER
           AS product_rank,
       product_id, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue,
       last(is_low ORDER BY order_date, order_id) AS needs_reorder
FROM measured(fact_orders)
GROUP BY store_id, product_id
QUALIFY product_rank <= 10
