SELECT 'published' AS stage,
       * REPLACE ((SELECT count(*) FROM quality_rejects) AS rejected_records)
FROM overview(fact_orders)
UNION ALL
SELECT 'loaded', * FROM overview(ingested_orders)
UNION ALL
SELECT 'streamed', * FROM overview(streamed_orders)
