SELECT * FROM queue(fact_orders)
