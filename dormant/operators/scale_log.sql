-- Contribution balance of the August 2026 survivors on a log scale between its 5th and 95th percentiles.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, period DESC, raw_member_id NULLS FIRST, income NULLS FIRST, instalments_paid NULLS FIRST, contribution_balance NULLS FIRST) AS rn
    FROM (SELECT * EXCLUDE (member_id), member_id AS raw_member_id, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM demographics
          WHERE loaded_at >= TIMESTAMP '2026-08-01' AND loaded_at < TIMESTAMP '2026-09-01')
    WHERE member_id IS NOT NULL
  ) WHERE rn = 1
),
bg AS (SELECT quantile_cont(contribution_balance, 0.05) AS lo, quantile_cont(contribution_balance, 0.95) AS hi FROM d),
lg AS (SELECT member_id, contribution_balance, CASE WHEN contribution_balance IS NULL THEN NULL WHEN bg.hi = bg.lo THEN 0.0 ELSE (ln(1 + CASE WHEN contribution_balance IS NULL THEN NULL WHEN contribution_balance < bg.lo THEN bg.lo WHEN contribution_balance > bg.hi THEN bg.hi ELSE contribution_balance END) - ln(1 + bg.lo)) / (ln(1 + bg.hi) - ln(1 + bg.lo)) END AS scaled FROM d, bg)
SELECT member_id, contribution_balance, scaled FROM lg
