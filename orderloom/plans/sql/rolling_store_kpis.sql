SELECT DISTINCT store_id, order_date, count(*) OVER period AS orders,
       sum(revenue) OVER period AS revenue, sum(margin) OVER period AS margin,
       count(*) FILTER (is_low) OVER period AS low_stock_lines,
       avg(fulfillment_days) OVER period AS mean_fulfillment_days
FROM measured(fact_orders)
WINDOW period AS (PARTITION BY store_id ORDER BY order_date RANGE INTERVAL 27 DAY PRECEDING)
