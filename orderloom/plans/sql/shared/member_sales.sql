SELECT dimension, member, count(*) AS orders, sum(revenue) AS revenue, sum(margin) AS margin
FROM (
    SELECT unnest(['store_id', 'product_id', 'category', 'order_date']) AS dimension,
           unnest([store_id, product_id, category, order_date::VARCHAR]) AS member, revenue, margin
    FROM measured($input)
)
GROUP BY dimension, member
