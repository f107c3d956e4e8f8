SELECT count(*) AS rejected_records FROM quality_rejects
