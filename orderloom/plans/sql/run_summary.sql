SELECT (SELECT count(*) FROM accepted_records) AS accepted,
       (SELECT count(*) FROM checked_records WHERE reasons <> '') AS rejected,
       (SELECT count(*) FROM file_verdicts WHERE status <> 'ok') AS refused_files,
       gross_revenue, gross_margin
FROM kpis(ingested_orders)
