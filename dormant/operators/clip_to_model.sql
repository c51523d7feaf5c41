-- Benefit of the August 2026 profile survivors clipped to bounds fitted on the July 2026 survivors.
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, period DESC, raw_member_id NULLS FIRST, is_bank NULLS FIRST, is_health NULLS FIRST, is_insurance NULLS FIRST, is_other NULLS FIRST, benefit_value NULLS FIRST, branch_visits NULLS FIRST, events_education NULLS FIRST, events_recreation NULLS FIRST, events_foundation NULLS FIRST, alert_payment_habit NULLS FIRST, alert_credit_status NULLS FIRST, alert_payment_capacity NULLS FIRST, clv_range NULLS FIRST) AS rn
    FROM (SELECT * EXCLUDE (member_id), member_id AS raw_member_id, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM profiles
          WHERE loaded_at >= TIMESTAMP '2026-08-01' AND loaded_at < TIMESTAMP '2026-09-01')
    WHERE member_id IS NOT NULL
  ) WHERE rn = 1
),
pj AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, period DESC, raw_member_id NULLS FIRST, is_bank NULLS FIRST, is_health NULLS FIRST, is_insurance NULLS FIRST, is_other NULLS FIRST, benefit_value NULLS FIRST, branch_visits NULLS FIRST, events_education NULLS FIRST, events_recreation NULLS FIRST, events_foundation NULLS FIRST, alert_payment_habit NULLS FIRST, alert_credit_status NULLS FIRST, alert_payment_capacity NULLS FIRST, clv_range NULLS FIRST) AS rn
    FROM (SELECT * EXCLUDE (member_id), member_id AS raw_member_id, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM profiles
          WHERE loaded_at >= TIMESTAMP '2026-07-01' AND loaded_at < TIMESTAMP '2026-08-01')
    WHERE member_id IS NOT NULL
  ) WHERE rn = 1
),
b AS (SELECT quantile_cont(benefit_value, 0.05) AS lo, quantile_cont(benefit_value, 0.95) AS hi FROM pj)
SELECT member_id, benefit_value, CASE WHEN benefit_value IS NULL THEN NULL WHEN benefit_value < b.lo THEN b.lo WHEN benefit_value > b.hi THEN b.hi ELSE benefit_value END AS clipped FROM p, b
