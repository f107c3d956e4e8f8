SELECT store_id, order_month, orders,
       days[(50 * orders + 99) // 100] AS p50_days,
       days[(90 * orders + 99) // 100] AS p90_days,
       days[(99 * orders + 99) // 100] AS p99_days,
       days[-1] AS max_days
FROM (
    SELECT store_id, order_month, count(*) AS orders, list_sort(list(fulfillment_days)) AS days
    FROM measured(fact_orders)
    GROUP BY store_id, order_month
)
