SELECT * FROM checked_records WHERE reasons = ''
