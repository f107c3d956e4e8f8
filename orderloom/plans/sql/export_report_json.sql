SELECT 'metrics' AS section, 1::BIGINT AS row_no,
       * REPLACE (gross_revenue::VARCHAR AS gross_revenue, gross_margin::VARCHAR AS gross_margin)
FROM headline
UNION ALL BY NAME
SELECT 'stores' AS section, revenue_rank AS row_no,
       * EXCLUDE (revenue_rank) REPLACE (revenue::VARCHAR AS revenue, margin::VARCHAR AS margin)
FROM ranked_stores
UNION ALL BY NAME
SELECT 'reorder_queue' AS section, * RENAME (priority AS row_no)
FROM queue(fact_orders)
