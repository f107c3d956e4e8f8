SELECT store_id, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share,
       count(stock_gap) AS reorder_items,
       coalesce(sum(stock_gap), 0)::BIGINT AS total_stock_gap
FROM stores(fact_orders)
LEFT JOIN queue(fact_orders) USING (store_id)
GROUP BY store_id, revenue
