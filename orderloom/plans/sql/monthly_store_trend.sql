WITH months AS (
    SELECT store_id, order_month, sum(revenue) AS revenue, sum(margin) AS margin
    FROM measured(fact_orders)
    GROUP BY store_id, order_month
)
SELECT this.*, month_ago.revenue AS previous_month_revenue,
       year_ago.revenue AS previous_year_revenue,
       sum(this.revenue) OVER (
           PARTITION BY this.store_id, year(this.order_month) ORDER BY this.order_month
       ) AS year_to_date_revenue
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.store_id = this.store_id
    AND month_ago.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.store_id = this.store_id
    AND year_ago.order_month = this.order_month - INTERVAL 1 YEAR
