SELECT * FROM queue(ingested_orders)
