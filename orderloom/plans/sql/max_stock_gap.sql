SELECT greatest(max(stock_gap), 1) AS max_stock_gap FROM queue(fact_orders)
