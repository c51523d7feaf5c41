-- Months from the holdings reference month back to the latest rise in product count; 12 when none.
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
), history AS (
  SELECT period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, count(DISTINCT product_group) AS product_count
  FROM holdings
  WHERE year(loaded_at) * 12 + month(loaded_at) - 1 BETWEEN (SELECT m FROM resolved WHERE grp = 'holdings') - 11
                                                       AND (SELECT m FROM resolved WHERE grp = 'holdings')
    AND is_held = 1 AND product_group IS NOT NULL
    AND (CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END) IN (SELECT member_id FROM population)
  GROUP BY 1, 2
),
ref AS (SELECT coalesce(max(period), '202608') AS p FROM history WHERE period < '202609'),
lagged AS (
  SELECT member_id, period, product_count,
    lag(product_count) OVER (PARTITION BY member_id ORDER BY period) AS prev
  FROM history
),
rises AS (
  SELECT member_id, max(CAST(left(period, 4) AS INTEGER) * 12 + CAST(right(period, 2) AS INTEGER) - 1) AS last_rise
  FROM lagged WHERE product_count > prev GROUP BY member_id
)
SELECT p.member_id,
  CAST(coalesce((SELECT CAST(left(p, 4) AS INTEGER) * 12 + CAST(right(p, 2) AS INTEGER) - 1 FROM ref) - r.last_rise, 12) AS INTEGER) AS months_since_upgrade
FROM (SELECT DISTINCT member_id FROM population) p LEFT JOIN rises r USING (member_id)
