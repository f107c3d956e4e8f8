SELECT 1::BIGINT AS metrics_records, store_records, queue_records,
       store_records + queue_records AS page_rows, order_count AS orders, gross_revenue,
       (SELECT count(*) FROM quality_rejects) AS rejected_records, gross_margin AS store_margin,
       (SELECT coalesce(sum(stock_gap), 0)::BIGINT FROM queue($input)) AS total_stock_gap
FROM (
    SELECT *, (SELECT count(*) FROM stores($input)) AS store_records,
           (SELECT count(*) FROM queue($input)) AS queue_records
    FROM kpis($input)
)
