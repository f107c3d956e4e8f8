SELECT store_id, product_id, sum(quantity)::BIGINT AS recent_units FROM fact_orders GROUP BY ALL
