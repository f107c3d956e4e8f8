SELECT * FROM ingested_rejects
