SELECT store_id, product_id, order_date, lag(order_date) OVER pair AS previous_date,
       lag(inventory_on_hand) OVER pair AS stock_before, inventory_on_hand AS stock_after,
       stock_after - stock_before + day_units AS implied_units, lag(is_low) OVER pair AS was_low
FROM readings
WINDOW pair AS (PARTITION BY store_id, product_id ORDER BY order_date)
QUALIFY stock_after > stock_before
