SELECT file_id, sha256(file_bytes)[:16] AS batch_id, header.fields AS names,
       list_filter(
           ['category', 'fulfillment_days', 'inventory_on_hand', 'order_date', 'order_id',
            'product_id', 'quantity', 'reorder_level', 'store_id', 'unit_cost', 'unit_price'],
           lambda name: NOT coalesce(list_contains(header.fields, name), false)) AS missing,
       CASE WHEN try(decode(file_bytes)) IS NULL THEN 'bad_encoding'
            WHEN len(missing) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS status
FROM order_files
LEFT JOIN (SELECT * FROM csv_records WHERE line_no = 0) AS header USING (file_id)
