SELECT 1 AS edition, * FROM report_figures(fact_orders)
UNION ALL
SELECT 2, * FROM report_figures(merged_orders)
