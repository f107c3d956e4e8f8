SELECT store_id, product_id, count(*) FILTER (margin < 0) AS loss_orders,
       (sum(quantity) FILTER (margin < 0))::BIGINT AS loss_units,
       sum(margin) FILTER (margin < 0) AS loss_margin, sum(margin) AS net_margin
FROM measured(fact_orders)
GROUP BY store_id, product_id
HAVING loss_orders > 0
