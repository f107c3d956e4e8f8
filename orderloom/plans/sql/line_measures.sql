SELECT order_id, order_date, store_id, product_id, revenue, margin FROM measured(fact_orders)
