SELECT store_id,
       count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units,
       sum(revenue) AS revenue,
       sum(margin) AS margin,
       round(sum(fulfillment_days)::DOUBLE / count(*) * 100) / 100 AS average_fulfillment_days
FROM measured($input)
GROUP BY store_id
