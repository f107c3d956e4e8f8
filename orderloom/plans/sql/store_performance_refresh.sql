SELECT * FROM stores(merged_orders)
