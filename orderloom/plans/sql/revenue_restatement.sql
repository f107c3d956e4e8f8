SELECT store_id, order_month,
       coalesce(sum(revenue) FILTER (side = 'before'), 0) AS revenue_before,
       coalesce(sum(revenue) FILTER (side = 'new'), 0) AS new_order_revenue,
       coalesce(sum(revenue) FILTER (side = 'known'), 0) - revenue_before AS correction_revenue,
       coalesce(sum(revenue) FILTER (side <> 'before'), 0) AS revenue_after
FROM (
    SELECT 'before' AS side, * FROM measured(fact_orders)
    UNION ALL BY NAME
    SELECT if(order_id IN (SELECT order_id FROM fact_orders), 'known', 'new') AS side, *
    FROM measured(merged_orders)
)
GROUP BY store_id, order_month
