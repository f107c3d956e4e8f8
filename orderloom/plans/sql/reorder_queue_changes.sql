SELECT store_id, product_id,
       CASE WHEN earlier.stock_gap IS NULL THEN 'entered'
            WHEN later.stock_gap IS NULL THEN 'left'
            ELSE 'changed' END AS change_type,
       earlier.stock_gap AS gap_before, later.stock_gap AS gap_after
FROM queue(fact_orders) AS earlier
FULL JOIN queue(merged_orders) AS later USING (store_id, product_id)
WHERE earlier.stock_gap IS DISTINCT FROM later.stock_gap
