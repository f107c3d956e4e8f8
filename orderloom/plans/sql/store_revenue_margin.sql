SELECT store_id, revenue, margin FROM stores(fact_orders)
