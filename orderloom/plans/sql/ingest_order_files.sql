WITH counts AS (
    SELECT load_id AS file_id,
           count(*) FILTER (reasons = '') AS accepted, count(*) FILTER (reasons <> '') AS rejected
    FROM checked_records
    GROUP BY load_id
),
changes AS (
    SELECT load_id AS file_id, sum(revenue_change) AS revenue, sum(margin_change) AS margin
    FROM steps(accepted_records)
    GROUP BY load_id
),
loaded AS (
    SELECT file_id, coalesce(accepted, 0) AS accepted, coalesce(rejected, 0) AS rejected,
           (SELECT gross_revenue FROM kpis(fact_orders))
               + coalesce(sum(revenue) OVER (ORDER BY file_id), 0) AS gross_revenue,
           (SELECT gross_margin FROM kpis(fact_orders))
               + coalesce(sum(margin) OVER (ORDER BY file_id), 0) AS gross_margin
    FROM file_verdicts
    LEFT JOIN counts USING (file_id)
    LEFT JOIN changes USING (file_id)
    WHERE status = 'ok'
)
SELECT file_id, batch_id, status, accepted, rejected, gross_revenue, gross_margin
FROM file_verdicts
LEFT JOIN loaded USING (file_id)
