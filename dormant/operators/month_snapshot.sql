-- Holdings rows loaded in August 2026.
SELECT * FROM holdings WHERE loaded_at >= TIMESTAMP '2026-08-01' AND loaded_at < TIMESTAMP '2026-09-01'
