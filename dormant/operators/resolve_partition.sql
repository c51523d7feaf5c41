-- Newest complete load month per source group among 202608, 202607, 202606.
WITH counted AS (
  SELECT source, year(loaded_at) * 12 + month(loaded_at) - 1 AS m, count(DISTINCT member_id) AS n FROM (
    SELECT 'holdings' AS source, loaded_at, member_id FROM holdings WHERE is_held = 1
    UNION ALL SELECT 'profiles', loaded_at, member_id FROM profiles
    UNION ALL SELECT 'demographics', loaded_at, member_id FROM demographics
    UNION ALL SELECT 'invoices', loaded_at, member_id FROM invoices
    UNION ALL SELECT 'payments', loaded_at, member_id FROM payments
  ) WHERE member_id IS NOT NULL GROUP BY 1, 2
),
grid AS (
  SELECT s.source, s.grp, g.m FROM (VALUES ('holdings', 'holdings'), ('profiles', 'profiles'),
    ('demographics', 'demographics'), ('invoices', 'billing'), ('payments', 'billing')) s(source, grp),
    (SELECT unnest(range(2026 * 12 + 4, 2026 * 12 + 8)) AS m) g
),
flagged AS (
  SELECT g.grp, g.m, coalesce(c.n, 0) AS n,
    coalesce(lag(coalesce(c.n, 0)) OVER (PARTITION BY g.source ORDER BY g.m), 0) AS prev
  FROM grid g LEFT JOIN counted c ON c.source = g.source AND c.m = g.m
),
resolved AS (
  SELECT grp, max(m) AS m FROM (
    SELECT grp, m FROM flagged WHERE m >= 2026 * 12 + 5
    GROUP BY grp, m HAVING bool_and(n > 0 AND n >= 0.9 * prev)
  ) GROUP BY grp
)
SELECT grp AS source_group, printf('%04d%02d', m // 12, m % 12 + 1) AS resolved_period FROM resolved
