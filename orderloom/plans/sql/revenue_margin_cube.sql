SELECT grouping(store, kind, period)::INTEGER AS rolled_up,
       coalesce(store, 'ALL') AS store_id, coalesce(kind, 'ALL') AS category,
       coalesce(period, 'ALL') AS order_month,
       count(*) AS orders, count(DISTINCT product_id) AS products, sum(quantity)::BIGINT AS units,
       sum(revenue) AS revenue, sum(margin) AS margin
FROM (
    SELECT store_id AS store, category AS kind, strftime(order_date, '%Y-%m') AS period, *
    FROM measured(fact_orders)
)
GROUP BY CUBE (store, kind, period)
HAVING count(*) > 0
