SELECT reason,
       (row_number() OVER (PARTITION BY reason ORDER BY count(*) DESC, text))::INTEGER
           AS value_rank,
       text AS bad_value, count(*) AS reject_rows
FROM cells(raw_rows)
WHERE kind <> 'text' AND reason IS NOT NULL
GROUP BY reason, text
QUALIFY value_rank <= 10
