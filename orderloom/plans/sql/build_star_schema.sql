WITH members AS (
    SELECT dimension, member, built.orders AS built_orders,
           row_number() OVER (PARTITION BY dimension ORDER BY built.orders IS NULL, member)
               AS member_key
    FROM member_sales(fact_orders) AS built
    FULL JOIN member_sales(merged_orders) USING (dimension, member)
)
SELECT 'built' AS stage, dimension, member, member_key, orders, revenue, margin
FROM members
JOIN member_sales(fact_orders) USING (dimension, member)
UNION ALL
SELECT 'refreshed', dimension, member, member_key,
       coalesce(orders, 0), coalesce(revenue, 0), coalesce(margin, 0)
FROM members
LEFT JOIN member_sales(merged_orders) USING (dimension, member)
