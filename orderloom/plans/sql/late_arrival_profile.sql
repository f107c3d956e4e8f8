SELECT (received_at::DATE - order_date)::INTEGER AS lag_days, count(*) AS orders,
       sum(revenue) AS revenue,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT * FROM measured(order_updates)
    ANTI JOIN fact_orders USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id) = 1
)
GROUP BY lag_days
