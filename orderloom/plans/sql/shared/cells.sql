-- One row per cell, with its trimmed text, its value and the code of the rule that it breaks.
WITH rules(column_name, kind, rule_no) AS (
    VALUES ('order_id', 'text', 1), ('store_id', 'text', 2), ('product_id', 'text', 3),
           ('category', 'text', 4), ('order_date', 'date', 5), ('quantity', 'integer', 6),
           ('inventory_on_hand', 'integer', 7), ('reorder_level', 'integer', 8),
           ('fulfillment_days', 'integer', 9), ('unit_price', 'money', 10),
           ('unit_cost', 'money', 11)
),
trimmed AS MATERIALIZED (
    SELECT load_id, line_no, has_extra_cells, column_name, kind, rule_no, cell,
           regexp_replace(coalesce(cell, ''),
               '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS text
    FROM (SELECT * FROM $input) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        order_id, order_date, store_id, product_id, category, quantity, unit_price, unit_cost,
        inventory_on_hand, reorder_level, fulfillment_days))
    JOIN rules USING (column_name)
),
spelled AS MATERIALIZED (
    -- Unicode keeps the digits of each script in a run from zero to nine.
    SELECT kind, text,
           array_to_string(list_transform(string_split(text, ''), lambda c:
               CASE WHEN unicode(c) > 127 AND regexp_matches(c, '\p{Nd}')
                    THEN ((list_position(list_transform(range(1, 52), lambda back:
                              regexp_matches(chr(unicode(c) - back::INTEGER), '\p{Nd}')),
                          false) - 1) % 10)::VARCHAR
                    ELSE c END), '') AS digits,
           replace(digits, '_', '') AS number,
           -- The cast loses digits after a long run of zeros, so those move into the exponent.
           regexp_extract(replace(number, '.', ''), '^[+-]?0*(\d*)', 1) AS significant,
           coalesce(try_cast(regexp_extract(number, '[eE](.*)', 1) AS DOUBLE), 0)
               + length(significant) - length(regexp_extract(number, '\.(\d*)', 1)) AS exponent,
           format('0.{}e{:.0f}', significant, exponent) AS scientific
    FROM (SELECT DISTINCT kind, text FROM trimmed WHERE kind IN ('integer', 'money'))
),
numbers AS (
    SELECT kind, text,
           if(kind = 'integer',
              regexp_full_match(digits, '[+-]?\d+(_\d+)*'),
              regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS well_formed,
           (well_formed AND regexp_matches(number, '^-[0.]*[1-9]'))
               OR (kind = 'money' AND lower(number) IN ('-inf', '-infinity')) AS negative,
           CASE WHEN NOT well_formed OR negative THEN NULL
                WHEN try_cast(number AS DOUBLE) < 0.001 THEN 0
                WHEN kind = 'integer' THEN try_cast(number AS INTEGER)
                ELSE try_cast(scientific AS DECIMAL(12, 2)) END AS amount
    FROM spelled
),
dates AS (
    SELECT kind, text,
           CASE WHEN starts_with(text, '0000') THEN NULL
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d|\d{8}')
                    THEN try_strptime(compact, '%Y%m%d')::DATE
                WHEN regexp_full_match(text, '\d{4}(-W\d\d(-[1-7])?|W\d\d[1-7]?)')
                     AND week(week_day) = try_cast(compact[6:7] AS INTEGER)
                     AND year(week_day) <= 9999
                    THEN week_day END AS day
    FROM (
        SELECT DISTINCT kind, text, replace(text, '-', '') AS compact,
               try_strptime(rpad(compact, 8, '1'), '%GW%V%u')::DATE AS week_day
        FROM trimmed
        WHERE kind = 'date'
    )
)
SELECT trimmed.*, amount, day,
       CASE WHEN kind = 'text' THEN if(text = '', 'missing_', NULL)
            WHEN negative THEN 'negative_'
            WHEN amount IS NULL AND day IS NULL THEN 'invalid_' END || column_name AS reason
FROM trimmed
LEFT JOIN numbers USING (kind, text)
LEFT JOIN dates USING (kind, text)
