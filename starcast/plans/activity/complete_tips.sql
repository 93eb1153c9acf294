SELECT * FROM tips WHERE likes IS NOT NULL AND text IS NOT NULL
