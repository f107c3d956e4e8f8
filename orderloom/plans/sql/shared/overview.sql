SELECT order_count, gross_revenue, gross_margin,
       (SELECT count(*) FROM stores($input)) AS stores,
       (SELECT count(*) FROM queue($input)) AS reorder_items,
       (SELECT count(*) FROM ingested_rejects) AS rejected_records,
       (SELECT count(*) FROM queue($input) WHERE category IN ('Pantry', 'Toys & Games'))
           AS chosen_items
FROM kpis($input)
