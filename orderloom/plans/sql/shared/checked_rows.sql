SELECT * EXCLUDE (has_extra_cells, cell_reasons),
       concat_ws(',', if(has_extra_cells, 'malformed_row', NULL), cell_reasons,
           if(order_id <> '' AND count(*) OVER (PARTITION BY load_id, order_id) > 1,
              'duplicate_order_id', NULL)) AS reasons
FROM (
    SELECT load_id, line_no, has_extra_cells,
           max(text) FILTER (column_name = 'order_id') AS order_id,
           max(day) AS order_date,
           max(text) FILTER (column_name = 'store_id') AS store_id,
           max(text) FILTER (column_name = 'product_id') AS product_id,
           max(text) FILTER (column_name = 'category') AS category,
           (max(amount) FILTER (column_name = 'quantity'))::INTEGER AS quantity,
           (max(amount) FILTER (column_name = 'unit_price'))::DECIMAL(12, 2) AS unit_price,
           (max(amount) FILTER (column_name = 'unit_cost'))::DECIMAL(12, 2) AS unit_cost,
           (max(amount) FILTER (column_name = 'inventory_on_hand'))::INTEGER AS inventory_on_hand,
           (max(amount) FILTER (column_name = 'reorder_level'))::INTEGER AS reorder_level,
           (max(amount) FILTER (column_name = 'fulfillment_days'))::INTEGER AS fulfillment_days,
           string_agg(reason, ',' ORDER BY rule_no) AS cell_reasons
    FROM cells($input)
    GROUP BY load_id, line_no, has_extra_cells
)
