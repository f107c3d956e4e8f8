SELECT load_id, line_no, order_id, reasons, reasons = '' AS accepted FROM checked_rows(raw_rows)
