SELECT * FROM upserted(order_updates)
