SELECT file_id, batch_id, byte_count,
       min(file_id) OVER (PARTITION BY batch_id) AS first_file_id,
       file_id <> first_file_id AS is_resend
FROM (
    SELECT file_id, sha256(file_bytes)[:16] AS batch_id, octet_length(file_bytes) AS byte_count
    FROM order_files
)
