SELECT * EXCLUDE (priority) FROM queue(merged_orders)
