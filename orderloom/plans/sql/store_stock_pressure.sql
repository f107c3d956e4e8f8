SELECT store_id, count(*) AS products, count(*) FILTER (is_low) AS reorder_items,
       count(*) FILTER (inventory_on_hand = 0) AS out_of_stock_items,
       coalesce(sum(stock_gap * unit_cost::DECIMAL(25, 2)) FILTER (is_low), 0) AS refill_cost,
       low_stock_lines
FROM positions(fact_orders)
JOIN (
    SELECT store_id, count(*) FILTER (is_low) AS low_stock_lines
    FROM measured(fact_orders)
    GROUP BY store_id
) USING (store_id)
GROUP BY store_id, low_stock_lines
