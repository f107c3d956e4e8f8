SELECT row_number() OVER (ORDER BY revenue DESC, store_id) AS revenue_rank, *
FROM stores(fact_orders)
