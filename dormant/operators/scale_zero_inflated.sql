-- Branch visits of the August 2026 profile survivors on the zero-inflated scale.
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, period DESC, raw_member_id NULLS FIRST, is_bank NULLS FIRST, is_health NULLS FIRST, is_insurance NULLS FIRST, is_other NULLS FIRST, benefit_value NULLS FIRST, branch_visits NULLS FIRST, events_education NULLS FIRST, events_recreation NULLS FIRST, events_foundation NULLS FIRST, alert_payment_habit NULLS FIRST, alert_credit_status NULLS FIRST, alert_payment_capacity NULLS FIRST, clv_range NULLS FIRST) AS rn
    FROM (SELECT * EXCLUDE (member_id), member_id AS raw_member_id, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM profiles
          WHERE loaded_at >= TIMESTAMP '2026-08-01' AND loaded_at < TIMESTAMP '2026-09-01')
    WHERE member_id IS NOT NULL
  ) WHERE rn = 1
),
bz AS (SELECT quantile_cont(CASE WHEN branch_visits > 0 THEN branch_visits END, 0.05) AS lo,
              quantile_cont(CASE WHEN branch_visits > 0 THEN branch_visits END, 0.95) AS hi FROM p),
zi AS (SELECT member_id, branch_visits, CASE WHEN branch_visits IS NULL OR branch_visits <= 0 THEN 0.0 WHEN bz.hi = bz.lo THEN 0.1 ELSE 0.1 + 0.9 * (ln(1 + CASE WHEN branch_visits IS NULL THEN NULL WHEN branch_visits < bz.lo THEN bz.lo WHEN branch_visits > bz.hi THEN bz.hi ELSE branch_visits END) - ln(1 + bz.lo)) / (ln(1 + bz.hi) - ln(1 + bz.lo)) END AS value FROM p, bz)
SELECT member_id, branch_visits, value, 1 - value AS inverted FROM zi
