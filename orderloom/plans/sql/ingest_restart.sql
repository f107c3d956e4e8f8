WITH first_files AS (
    SELECT * FROM file_verdicts
    QUALIFY row_number() OVER (ORDER BY file_id) <= count(*) OVER () // 2
),
first_batches AS (SELECT batch_id FROM first_files WHERE status = 'ok'),
first_orders AS (
    SELECT * FROM states(accepted_records)
    WHERE load_id IS NULL OR load_id IN (SELECT file_id FROM first_files)
    QUALIFY state_no = max(state_no) OVER (PARTITION BY order_id)
),
halfway AS (
    SELECT count(*) AS orders,
           coalesce(sum(revenue), 0) AS gross_revenue,
           coalesce(sum(margin), 0) AS gross_margin,
           (SELECT count(*) FROM quality_rejects ANTI JOIN first_batches USING (batch_id))
               + (SELECT count(*) FROM new_rejects SEMI JOIN first_batches USING (batch_id))
               AS rejected_records
    FROM first_orders
)
SELECT unnest(['first_run', 'stopped']) AS stage, * FROM halfway
UNION ALL
SELECT unnest(['restarted', 'repeated']), order_count, gross_revenue, gross_margin,
       (SELECT count(*) FROM ingested_rejects)
FROM kpis(ingested_orders)
