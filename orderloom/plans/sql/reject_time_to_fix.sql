WITH attempts AS (
    SELECT DISTINCT load_id, order_id, received_at, reasons = '' AS accepted
    FROM checked_rows(raw_rows)
    JOIN order_loads USING (load_id)
    WHERE order_id <> ''
)
SELECT failed.load_id, failed.order_id, fix.load_id AS fixed_load_id,
       (epoch_us(fix.received_at) - epoch_us(failed.received_at)) // 1000000 AS seconds_to_fix
FROM (SELECT * FROM attempts WHERE NOT accepted) AS failed
ASOF LEFT JOIN (SELECT * FROM attempts WHERE accepted) AS fix
    ON failed.order_id = fix.order_id AND failed.load_id < fix.load_id
