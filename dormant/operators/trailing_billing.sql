-- Six-month billing averages ending at the billing reference month, and the overdue share.
WITH population AS (
  SELECT DISTINCT '202609' AS period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, status_code, status_name
  FROM membership
  WHERE loaded_at >= TIMESTAMP '2026-09-01' AND loaded_at < TIMESTAMP '2026-10-01'
    AND is_current = 1 AND source_system = 'CORE' AND status_type = 1 AND status_name = 'Inactive'
    AND (CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END) IS NOT NULL
), counted AS (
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
), inv AS (
  SELECT period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, sum(overdue) AS overdue, sum(billed) AS billed
  FROM invoices
  WHERE year(loaded_at) * 12 + month(loaded_at) - 1 BETWEEN (SELECT m FROM resolved WHERE grp = 'billing') - 5
                                                       AND (SELECT m FROM resolved WHERE grp = 'billing')
    AND concept IS NOT NULL GROUP BY 1, 2
),
pay AS (
  SELECT period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, sum(paid) AS paid
  FROM payments
  WHERE year(loaded_at) * 12 + month(loaded_at) - 1 BETWEEN (SELECT m FROM resolved WHERE grp = 'billing') - 5
                                                       AND (SELECT m FROM resolved WHERE grp = 'billing')
    AND concept IS NOT NULL GROUP BY 1, 2
),
billing AS (
  SELECT coalesce(inv.period, pay.period) AS period, coalesce(inv.member_id, pay.member_id) AS member_id,
    inv.overdue, inv.billed, pay.paid
  FROM inv FULL JOIN pay ON inv.period = pay.period AND inv.member_id = pay.member_id
  WHERE coalesce(inv.member_id, pay.member_id) IN (SELECT member_id FROM population)
),
ref AS (
  SELECT coalesce(max(period), '202608') AS p FROM billing WHERE period < '202609'
),
win AS (
  SELECT *, (CAST(left(p, 4) AS INTEGER) * 12 + CAST(right(p, 2) AS INTEGER) - 1) AS ref_m FROM ref
),
rows AS (
  SELECT b.* FROM billing b, win
  WHERE b.period BETWEEN printf('%04d%02d', (win.ref_m - 5) // 12, (win.ref_m - 5) % 12 + 1) AND win.p
),
agg AS (
  SELECT member_id, coalesce(CAST(sum(billed) AS DOUBLE), 0) / 6 AS avg_billed,
    coalesce(CAST(sum(paid) AS DOUBLE), 0) / 6 AS paid_raw,
    coalesce(CAST(avg(overdue) AS DOUBLE), 0) AS avg_overdue
  FROM rows GROUP BY member_id
),
adj AS (
  SELECT member_id, avg_billed, avg_overdue,
    CASE WHEN paid_raw < 0 THEN 0.0 WHEN paid_raw > avg_billed THEN avg_billed ELSE paid_raw END AS avg_paid
  FROM agg
)
SELECT p.member_id, coalesce(a.avg_billed, 0.0) AS avg_billed, coalesce(a.avg_paid, 0.0) AS avg_paid,
  coalesce(a.avg_overdue, 0.0) AS avg_overdue,
  coalesce(CASE WHEN a.avg_overdue + a.avg_billed > 0 THEN a.avg_overdue / (a.avg_overdue + a.avg_billed) ELSE 0.0 END, 0.0) AS overdue_share
FROM (SELECT DISTINCT member_id FROM population) p LEFT JOIN adj a USING (member_id)
