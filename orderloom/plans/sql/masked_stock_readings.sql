SELECT store_id, product_id, shown.order_id AS masking_order_id, shown.order_date AS masking_date,
       shown.stock_gap AS shown_gap, hidden.order_date AS real_date, hidden.stock_gap AS real_gap,
       shown.is_low <> hidden.is_low AS misleads_queue
FROM positions(fact_orders) AS shown
LEFT JOIN (
    SELECT * FROM readings
    WHERE order_date <= DATE '2025-12-28'
    QUALIFY order_date = max(order_date) OVER (PARTITION BY store_id, product_id)
) AS hidden USING (store_id, product_id)
WHERE shown.order_date > DATE '2025-12-28'
