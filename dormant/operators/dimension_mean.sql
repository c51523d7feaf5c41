-- Row-wise mean of the three scaled inputs, skipping missing ones, per member of any input.
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, period DESC, raw_member_id NULLS FIRST, tenure_years NULLS FIRST) AS rn
    FROM (SELECT * EXCLUDE (member_id), member_id AS raw_member_id, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM tenure
          WHERE loaded_at >= TIMESTAMP '2026-08-01' AND loaded_at < TIMESTAMP '2026-09-01')
    WHERE member_id IS NOT NULL
  ) WHERE rn = 1
),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, period DESC, raw_member_id NULLS FIRST, income NULLS FIRST, instalments_paid NULLS FIRST, contribution_balance NULLS FIRST) AS rn
    FROM (SELECT * EXCLUDE (member_id), member_id AS raw_member_id, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM demographics
          WHERE loaded_at >= TIMESTAMP '2026-08-01' AND loaded_at < TIMESTAMP '2026-09-01')
    WHERE member_id IS NOT NULL
  ) WHERE rn = 1
),
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, period DESC, raw_member_id NULLS FIRST, is_bank NULLS FIRST, is_health NULLS FIRST, is_insurance NULLS FIRST, is_other NULLS FIRST, benefit_value NULLS FIRST, branch_visits NULLS FIRST, events_education NULLS FIRST, events_recreation NULLS FIRST, events_foundation NULLS FIRST, alert_payment_habit NULLS FIRST, alert_credit_status NULLS FIRST, alert_payment_capacity NULLS FIRST, clv_range NULLS FIRST) AS rn
    FROM (SELECT * EXCLUDE (member_id), member_id AS raw_member_id, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM profiles
          WHERE loaded_at >= TIMESTAMP '2026-08-01' AND loaded_at < TIMESTAMP '2026-09-01')
    WHERE member_id IS NOT NULL
  ) WHERE rn = 1
),
bl AS (SELECT quantile_cont(tenure_years, 0.05) AS lo, quantile_cont(tenure_years, 0.95) AS hi FROM t),
lin AS (SELECT member_id, tenure_years, CASE WHEN tenure_years IS NULL THEN NULL WHEN bl.hi = bl.lo THEN 0.0 ELSE (CASE WHEN tenure_years IS NULL THEN NULL WHEN tenure_years < bl.lo THEN bl.lo WHEN tenure_years > bl.hi THEN bl.hi ELSE tenure_years END - bl.lo) / (bl.hi - bl.lo) END AS scaled FROM t, bl),
bg AS (SELECT quantile_cont(contribution_balance, 0.05) AS lo, quantile_cont(contribution_balance, 0.95) AS hi FROM d),
lg AS (SELECT member_id, contribution_balance, CASE WHEN contribution_balance IS NULL THEN NULL WHEN bg.hi = bg.lo THEN 0.0 ELSE (ln(1 + CASE WHEN contribution_balance IS NULL THEN NULL WHEN contribution_balance < bg.lo THEN bg.lo WHEN contribution_balance > bg.hi THEN bg.hi ELSE contribution_balance END) - ln(1 + bg.lo)) / (ln(1 + bg.hi) - ln(1 + bg.lo)) END AS scaled FROM d, bg),
bz AS (SELECT quantile_cont(CASE WHEN branch_visits > 0 THEN branch_visits END, 0.05) AS lo,
              quantile_cont(CASE WHEN branch_visits > 0 THEN branch_visits END, 0.95) AS hi FROM p),
zi AS (SELECT member_id, branch_visits, CASE WHEN branch_visits IS NULL OR branch_visits <= 0 THEN 0.0 WHEN bz.hi = bz.lo THEN 0.1 ELSE 0.1 + 0.9 * (ln(1 + CASE WHEN branch_visits IS NULL THEN NULL WHEN branch_visits < bz.lo THEN bz.lo WHEN branch_visits > bz.hi THEN bz.hi ELSE branch_visits END) - ln(1 + bz.lo)) / (ln(1 + bz.hi) - ln(1 + bz.lo)) END AS value FROM p, bz),
j AS (
  SELECT coalesce(lin.member_id, lg.member_id, zi.member_id) AS member_id, lin.scaled AS a, lg.scaled AS b, zi.value AS c
  FROM lin FULL JOIN lg ON lin.member_id = lg.member_id FULL JOIN zi ON coalesce(lin.member_id, lg.member_id) = zi.member_id
)
SELECT member_id, (coalesce(a, 0) + coalesce(b, 0) + coalesce(c, 0)) / nullif(CAST(a IS NOT NULL AS INTEGER) + CAST(b IS NOT NULL AS INTEGER) + CAST(c IS NOT NULL AS INTEGER), 0) AS mean FROM j
