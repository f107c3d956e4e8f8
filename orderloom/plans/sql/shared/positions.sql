SELECT *, (sum(quantity) OVER pair)::BIGINT AS recent_units
FROM measured($input)
WINDOW pair AS (PARTITION BY store_id, product_id)
QUALIFY row_number() OVER (pair ORDER BY order_date DESC, order_id DESC) = 1
