WITH counts AS (
    SELECT load_id, batch_id, count(line_no) AS source_rows,
           count(*) FILTER (reasons <> '') AS rejected
    FROM order_loads
    LEFT JOIN checked_rows(raw_rows) USING (load_id)
    GROUP BY load_id, batch_id
)
SELECT load_id, counts.batch_id, source_rows, rejected,
       count(*) FILTER (state_no = 1) AS inserted,
       count(*) FILTER (state_no > 1 AND content <> content_before) AS updated,
       count(*) FILTER (state_no > 1 AND content = content_before) AS unchanged,
       coalesce(sum(revenue_change), 0) AS revenue_change
FROM counts
LEFT JOIN steps(accepted_rows) USING (load_id)
GROUP BY load_id, counts.batch_id, source_rows, rejected
