WITH sale_weeks AS (
    SELECT store_id, product_id, (order_date - DATE '2024-01-01') // 7 + 1 AS week,
           sum(quantity) AS units
    FROM fact_orders
    WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-28'
    GROUP BY ALL
    HAVING units > 0
),
weighted AS (
    SELECT *, week - lag(week, 1, 0) OVER (pair ORDER BY week) AS weeks_waited,
           if(row_number() OVER (pair ORDER BY week) = 1, 1, 0.2)
               * pow(0.8, row_number() OVER (pair ORDER BY week DESC) - 1) AS weight
    FROM sale_weeks
    WINDOW pair AS (PARTITION BY store_id, product_id)
)
SELECT store_id, product_id, count(*) AS sale_weeks, sum(weight * units) AS demand_size,
       sum(weight * weeks_waited) AS demand_interval, demand_size / demand_interval AS weekly_demand
FROM weighted
GROUP BY store_id, product_id
