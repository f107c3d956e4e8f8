SELECT * EXCLUDE (extra_cells), coalesce(len(extra_cells) > 0, false) AS has_extra_cells
FROM order_rows
