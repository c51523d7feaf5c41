-- CLV label of the August 2026 profile survivors scored by its position in Low, Medium, High, Top.
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loaded_at DESC, period DESC, raw_member_id NULLS FIRST, is_bank NULLS FIRST, is_health NULLS FIRST, is_insurance NULLS FIRST, is_other NULLS FIRST, benefit_value NULLS FIRST, branch_visits NULLS FIRST, events_education NULLS FIRST, events_recreation NULLS FIRST, events_foundation NULLS FIRST, alert_payment_habit NULLS FIRST, alert_credit_status NULLS FIRST, alert_payment_capacity NULLS FIRST, clv_range NULLS FIRST) AS rn
    FROM (SELECT * EXCLUDE (member_id), member_id AS raw_member_id, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM profiles
          WHERE loaded_at >= TIMESTAMP '2026-08-01' AND loaded_at < TIMESTAMP '2026-09-01')
    WHERE member_id IS NOT NULL
  ) WHERE rn = 1
),
l AS (SELECT member_id, CASE WHEN clv_range IS NULL OR strpos(clv_range, '.') = 0 THEN NULL ELSE regexp_replace(split_part(clv_range, '.', 2), '^\s+|\s+$', '', 'g') END AS clv_label FROM p),
c AS (SELECT member_id, clv_label, CAST(coalesce(list_position(['Low', 'Medium', 'High', 'Top'], clv_label), 0) - 1 AS INTEGER) AS code FROM l),
b AS (SELECT CAST(min(code) AS DOUBLE) AS lo, CAST(max(code) AS DOUBLE) AS hi FROM c)
SELECT member_id, clv_label, code,
  CASE WHEN b.hi = b.lo THEN CASE WHEN code > b.lo THEN 1.0 ELSE 0.0 END
       ELSE least(greatest((code - b.lo) / (b.hi - b.lo), 0.0), 1.0) END AS scaled
FROM c, b
