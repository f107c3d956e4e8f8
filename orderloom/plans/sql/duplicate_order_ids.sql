SELECT load_id, texts[1] AS order_id, count(*) AS copies, count(DISTINCT texts) AS versions,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM (
    SELECT load_id, line_no, list(text ORDER BY rule_no) AS texts
    FROM cells(raw_rows)
    GROUP BY load_id, line_no
)
WHERE texts[1] <> ''
GROUP BY load_id, texts[1]
HAVING count(*) > 1
