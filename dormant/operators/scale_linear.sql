-- Tenure of the August 2026 survivors scaled between its 5th and 95th percentiles, plain and inverted.
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, period DESC, raw_member_id NULLS FIRST, tenure_years NULLS FIRST) AS rn
    FROM (SELECT * EXCLUDE (member_id), member_id AS raw_member_id, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM tenure
          WHERE loaded_at >= TIMESTAMP '2026-08-01' AND loaded_at < TIMESTAMP '2026-09-01')
    WHERE member_id IS NOT NULL
  ) WHERE rn = 1
),
bl AS (SELECT quantile_cont(tenure_years, 0.05) AS lo, quantile_cont(tenure_years, 0.95) AS hi FROM t),
lin AS (SELECT member_id, tenure_years, CASE WHEN tenure_years IS NULL THEN NULL WHEN bl.hi = bl.lo THEN 0.0 ELSE (CASE WHEN tenure_years IS NULL THEN NULL WHEN tenure_years < bl.lo THEN bl.lo WHEN tenure_years > bl.hi THEN bl.hi ELSE tenure_years END - bl.lo) / (bl.hi - bl.lo) END AS scaled FROM t, bl)
SELECT member_id, tenure_years, scaled, 1 - scaled AS inverted FROM lin
