SELECT * EXCLUDE (load_id, revenue, margin, content, state_no)
FROM states($input)
QUALIFY state_no = max(state_no) OVER (PARTITION BY order_id)
