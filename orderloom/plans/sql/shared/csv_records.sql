-- The cells of every record of the readable files. The header has line_no 0.
WITH lines AS (
    SELECT file_id, unnest(found) AS record, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(try(decode(file_bytes)),
            '((?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\r\n]*)*)(?:\r\n|\r|\n|$)',
            1) AS found
        FROM order_files
    )
)
SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY place) - 1 AS line_no,
       list_transform(
           regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
           lambda cell: replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
               || regexp_replace(cell, '^"(?:[^"]|"")*"?', '')) AS fields
FROM lines
WHERE record <> '' OR place = 1
