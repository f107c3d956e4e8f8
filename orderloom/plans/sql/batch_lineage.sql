SELECT batch_id, count(order_date) AS stored_orders, coalesce(sum(revenue), 0) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(reasons) AS reject_rows
FROM (SELECT * FROM measured(fact_orders) UNION ALL BY NAME SELECT * FROM quality_rejects)
GROUP BY batch_id
