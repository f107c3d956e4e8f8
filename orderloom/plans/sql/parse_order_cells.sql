SELECT * EXCLUDE (reasons) FROM checked_rows(raw_rows)
