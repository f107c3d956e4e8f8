SELECT coalesce(sender, '') AS sender, date_trunc('week', received_at)::DATE AS week_start,
       count(DISTINCT load_id) AS loads,
       count(*) FILTER (line_no IS NULL) AS empty_loads,
       count(line_no) AS source_rows,
       count(*) FILTER (reasons <> '') AS rejected,
       rejected / nullif(source_rows, 0) AS reject_rate
FROM order_loads
LEFT JOIN checked_rows(raw_rows) USING (load_id)
GROUP BY 1, 2
