SELECT * FROM upserted(accepted_records)
