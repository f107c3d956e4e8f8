SELECT reason, count(*) AS reject_rows, count(*) FILTER (len(codes) = 1) AS sole_reason_rows,
       count(DISTINCT batch_id) AS batches,
       count(*) / (SELECT count(*) FROM quality_rejects) AS share_of_rejects
FROM coded_rejects
GROUP BY reason
