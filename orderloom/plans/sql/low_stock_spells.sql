SELECT store_id, product_id, min(low.order_date) AS start_date, ample.order_date AS recovered_date,
       (recovered_date - start_date)::INTEGER AS spell_days, count(*) AS readings,
       max(low.stock_gap) AS max_stock_gap
FROM (SELECT * FROM readings WHERE is_low) AS low
ASOF LEFT JOIN (
    SELECT store_id AS store, product_id AS product, order_date FROM readings WHERE NOT is_low
) AS ample ON store_id = store AND product_id = product AND low.order_date < ample.order_date
GROUP BY store_id, product_id, ample.order_date
