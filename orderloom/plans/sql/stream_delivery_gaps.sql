SELECT sender, last_load_id, next_load_id, microseconds // 1000000 AS silent_seconds
FROM (
    SELECT sender, load_id AS last_load_id, lead(load_id) OVER arrivals AS next_load_id,
           epoch_us(lead(received_at) OVER arrivals) - epoch_us(received_at) AS microseconds
    FROM order_loads
    WHERE sender IS NOT NULL
    WINDOW arrivals AS (PARTITION BY sender ORDER BY received_at, load_id)
)
WHERE to_microseconds(microseconds) > INTERVAL 168 HOUR
