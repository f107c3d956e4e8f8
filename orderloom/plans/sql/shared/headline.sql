SELECT * RENAME (order_count AS orders), (SELECT count(*) FROM quality_rejects) AS rejected_records
FROM kpis(fact_orders)
