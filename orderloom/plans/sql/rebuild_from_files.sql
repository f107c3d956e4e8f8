SELECT * RENAME (order_count AS orders), (SELECT count(*) FROM new_rejects) AS rejected_records
FROM kpis(rebuilt_orders)
