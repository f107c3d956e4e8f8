SELECT *,
       (quantity * unit_price::DECIMAL(25, 2))::DECIMAL(38, 2) AS revenue,
       (quantity * (unit_price - unit_cost)::DECIMAL(25, 2))::DECIMAL(38, 2) AS margin,
       inventory_on_hand <= reorder_level AS is_low,
       reorder_level - inventory_on_hand AS stock_gap,
       date_trunc('month', order_date)::DATE AS order_month
FROM $input
