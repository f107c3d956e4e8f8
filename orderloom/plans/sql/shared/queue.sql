SELECT row_number() OVER (ORDER BY stock_gap DESC, recent_units DESC, store_id, product_id)
           AS priority,
       store_id, product_id, category, inventory_on_hand, reorder_level, recent_units, stock_gap
FROM positions($input)
WHERE is_low
