SELECT column_name,
       count(line_no) FILTER (cell IS NULL) AS absent_cells,
       count(cell) FILTER (text = '') AS blank_cells,
       count(*) FILTER (text <> '' AND text <> cell) AS padded_cells,
       count(reason) FILTER (text <> '') AS unusable_cells,
       count(DISTINCT text) FILTER (text <> '') AS distinct_values,
       coalesce(max(length(text)), 0)::INTEGER AS max_length
FROM unnest(['order_id', 'order_date', 'store_id', 'product_id', 'category', 'quantity',
             'unit_price', 'unit_cost', 'inventory_on_hand', 'reorder_level', 'fulfillment_days'])
    AS names(column_name)
LEFT JOIN cells(raw_rows) USING (column_name)
GROUP BY column_name
