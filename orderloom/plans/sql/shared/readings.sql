SELECT *, (sum(quantity) OVER pair_day)::BIGINT AS day_units
FROM measured(fact_orders)
WINDOW pair_day AS (PARTITION BY store_id, product_id, order_date)
QUALIFY row_number() OVER (pair_day ORDER BY order_id DESC) = 1
