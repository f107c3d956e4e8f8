SELECT * FROM ranked_stores
