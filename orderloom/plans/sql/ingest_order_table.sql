SELECT * FROM ingested_orders
