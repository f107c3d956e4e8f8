SELECT *,
       lag(content) OVER history AS content_before,
       lag(batch_id) OVER history AS batch_before,
       revenue - coalesce(lag(revenue) OVER history, 0) AS revenue_change,
       margin - coalesce(lag(margin) OVER history, 0) AS margin_change
FROM states($input)
WINDOW history AS (PARTITION BY order_id ORDER BY state_no)
