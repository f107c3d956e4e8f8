SELECT batch_id, count(order_date) AS stored_orders, coalesce(sum(revenue), 0) AS revenue,
       count(reasons) AS reject_rows
FROM (SELECT * FROM measured(ingested_orders) UNION ALL BY NAME SELECT * FROM ingested_rejects)
GROUP BY batch_id
