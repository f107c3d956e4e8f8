WITH takers AS (
    SELECT product_id, store_id, stock_gap::BIGINT + 1 AS amount,
           sum(amount) OVER (PARTITION BY product_id ORDER BY priority) AS upper
    FROM queue(fact_orders)
),
givers AS (
    SELECT product_id, store_id, -stock_gap::BIGINT - 1 AS amount,
           sum(amount) OVER (PARTITION BY product_id ORDER BY stock_gap, store_id) AS upper
    FROM positions(fact_orders)
    WHERE NOT is_low
)
SELECT product_id, givers.store_id AS from_store_id, takers.store_id AS to_store_id,
       (least(givers.upper, takers.upper)
           - greatest(givers.upper - givers.amount, takers.upper - takers.amount))::BIGINT AS units
FROM givers
JOIN takers USING (product_id)
WHERE units > 0
