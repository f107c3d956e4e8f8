WITH aligned AS (
    -- Reversed, so that the last of a repeated name is found.
    SELECT file_id, line_no, len(fields) > len(names) AS has_extra_cells,
           list_reverse(list_resize(fields, len(names))) AS cell, list_reverse(names) AS name
    FROM csv_records
    JOIN file_verdicts USING (file_id)
    WHERE status = 'ok' AND line_no > 0
)
SELECT file_id AS load_id, line_no,
       cell[list_position(name, 'order_id')] AS order_id,
       cell[list_position(name, 'order_date')] AS order_date,
       cell[list_position(name, 'store_id')] AS store_id,
       cell[list_position(name, 'product_id')] AS product_id,
       cell[list_position(name, 'category')] AS category,
       cell[list_position(name, 'quantity')] AS quantity,
       cell[list_position(name, 'unit_price')] AS unit_price,
       cell[list_position(name, 'unit_cost')] AS unit_cost,
       cell[list_position(name, 'inventory_on_hand')] AS inventory_on_hand,
       cell[list_position(name, 'reorder_level')] AS reorder_level,
       cell[list_position(name, 'fulfillment_days')] AS fulfillment_days,
       has_extra_cells
FROM aligned
