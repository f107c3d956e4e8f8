SELECT received_date, reason, count(*) AS reject_rows
FROM (
    SELECT received_at::DATE AS received_date, unnest(string_split(reasons, ',')) AS reason
    FROM checked_rows(raw_rows)
    JOIN order_loads USING (load_id)
    WHERE reasons <> ''
)
GROUP BY received_date, reason
