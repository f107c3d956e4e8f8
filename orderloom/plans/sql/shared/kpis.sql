SELECT count(DISTINCT order_id) AS order_count,
       coalesce(sum(revenue), 0)::DECIMAL(38, 2) AS gross_revenue,
       coalesce(sum(margin), 0)::DECIMAL(38, 2) AS gross_margin,
       count(*) FILTER (is_low) AS low_stock_lines,
       coalesce(round(sum(fulfillment_days)::DOUBLE / count(*) * 100) / 100, 0)
           AS average_fulfillment_days
FROM measured($input)
