SELECT load_id, order_id, column_name,
       lag(new_value) OVER (PARTITION BY order_id, column_name ORDER BY state_no) AS old_value,
       new_value
FROM (
    UNPIVOT (
        SELECT load_id, order_id, state_no,
               COLUMNS(* EXCLUDE (load_id, order_id, state_no, batch_id, revenue, margin, content))
                   ::VARCHAR
        FROM states(order_updates)
    )
    ON COLUMNS(* EXCLUDE (load_id, order_id, state_no)) INTO NAME column_name VALUE new_value
)
QUALIFY old_value <> new_value
