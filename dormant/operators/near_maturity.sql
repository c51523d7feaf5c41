-- Plan members with the 0-90 month maturity flag.
WITH population AS (
  SELECT DISTINCT '202609' AS period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, status_code, status_name
  FROM membership
  WHERE loaded_at >= TIMESTAMP '2026-09-01' AND loaded_at < TIMESTAMP '2026-10-01'
    AND is_current = 1 AND source_system = 'CORE' AND status_type = 1 AND status_name = 'Inactive'
    AND (CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END) IS NOT NULL
),
p AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, matures_at FROM plans
  WHERE loaded_at >= TIMESTAMP '2026-07-01' AND loaded_at < TIMESTAMP '2026-08-01'
),
s AS (
  SELECT member_id, CAST((year(max(matures_at)) * 12 + month(max(matures_at))) - (2026 * 12 + 9) AS INTEGER) AS months_to_maturity
  FROM p WHERE member_id IN (SELECT member_id FROM population) GROUP BY member_id
)
SELECT member_id, months_to_maturity,
  CASE WHEN months_to_maturity IS NULL THEN NULL WHEN months_to_maturity BETWEEN 0 AND 90 THEN 1 ELSE 0 END AS near_maturity
FROM s
