SELECT received_at::DATE AS received_date, store_id, count(*) AS delivered_rows,
       sum(quantity)::BIGINT AS units, sum(revenue) AS delivered_value
FROM (SELECT DISTINCT * FROM measured(order_updates))
GROUP BY received_date, store_id
