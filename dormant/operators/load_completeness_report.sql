-- Every scored source and month from the first to the last load, zero-filled, with completeness.
WITH rows AS (
  SELECT 'holdings' AS source, loaded_at, member_id FROM holdings WHERE is_held = 1
  UNION ALL SELECT 'profiles', loaded_at, member_id FROM profiles
  UNION ALL SELECT 'demographics', loaded_at, member_id FROM demographics
  UNION ALL SELECT 'invoices', loaded_at, member_id FROM invoices
  UNION ALL SELECT 'payments', loaded_at, member_id FROM payments
),
counted AS (
  SELECT source, year(loaded_at) * 12 + month(loaded_at) - 1 AS m, count(DISTINCT member_id) AS n
  FROM rows WHERE member_id IS NOT NULL GROUP BY 1, 2
),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM counted),
grid AS (
  SELECT s.source, unnest(range(b.lo, b.hi + 1)) AS m
  FROM (VALUES ('holdings'), ('profiles'), ('demographics'), ('invoices'), ('payments')) s(source), bounds b
),
filled AS (
  SELECT g.source, g.m, coalesce(c.n, 0) AS n_members FROM grid g LEFT JOIN counted c USING (source, m)
)
SELECT source, printf('%04d%02d', m // 12, m % 12 + 1) AS load_month, n_members,
  coalesce(lag(n_members) OVER (PARTITION BY source ORDER BY m), 0) AS prev_members,
  n_members > 0 AND n_members >= 0.9 * coalesce(lag(n_members) OVER (PARTITION BY source ORDER BY m), 0) AS complete
FROM filled
