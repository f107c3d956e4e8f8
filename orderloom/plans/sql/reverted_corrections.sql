SELECT load_id, order_id, batch_id, batch_before AS undone_batch_id,
       state_no > min(state_no) OVER (PARTITION BY order_id, batch_id) AS is_resend,
       revenue_change
FROM steps(order_updates)
QUALIFY state_no > min(state_no) OVER (PARTITION BY order_id, content) AND content <> content_before
