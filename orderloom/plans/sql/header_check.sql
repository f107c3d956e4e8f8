SELECT file_id, status,
       if(status = 'missing_columns', 'Missing columns: ' || array_to_string(missing, ', '), NULL)
           AS message
FROM file_verdicts
