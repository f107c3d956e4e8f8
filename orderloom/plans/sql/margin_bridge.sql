WITH years AS (
    SELECT product_id, year(order_date)::INTEGER AS order_year, sum(quantity) AS units,
           (sum(revenue) * 100)::HUGEINT AS revenue, (sum(revenue - margin) * 100)::HUGEINT AS cost
    FROM measured(fact_orders)
    GROUP BY ALL
    HAVING units > 0
),
cents AS (
    SELECT this.product_id, this.order_year,
           (this.revenue - this.cost) - (earlier.revenue - earlier.cost) AS change,
           this.revenue - (2 * earlier.revenue * this.units + earlier.units) // (2 * earlier.units)
               AS price,
           (2 * earlier.cost * this.units + earlier.units) // (2 * earlier.units) - this.cost
               AS cost
    FROM years AS this
    JOIN years AS earlier
        ON earlier.product_id = this.product_id AND earlier.order_year = this.order_year - 1
)
SELECT product_id, order_year,
       (change::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS margin_change,
       (price::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS price_effect,
       (cost::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS cost_effect,
       ((change - price - cost)::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS volume_effect
FROM cents
