-- Row count of each of the eleven extracts of 2026-09-15.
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
), profile AS (
  SELECT period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, is_bank, is_health, is_insurance, is_other, benefit_value, branch_visits,
    CAST(events_education + events_recreation + events_foundation AS DOUBLE) AS total_events,
    alert_payment_habit, alert_credit_status, alert_payment_capacity, clv_range
  FROM profiles
  WHERE year(loaded_at) * 12 + month(loaded_at) - 1 = (SELECT m FROM resolved WHERE grp = 'profiles')
    AND (CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END) IN (SELECT member_id FROM population)
),
profile_survivor AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY period DESC, is_bank NULLS FIRST, is_health NULLS FIRST,
      is_insurance NULLS FIRST, is_other NULLS FIRST, benefit_value NULLS FIRST, branch_visits NULLS FIRST,
      total_events NULLS FIRST, alert_payment_habit NULLS FIRST, alert_credit_status NULLS FIRST,
      alert_payment_capacity NULLS FIRST, clv_range NULLS FIRST) AS rn
    FROM profile
  ) WHERE rn = 1
), wd AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, count(*) AS withdrawal_intents FROM withdrawals
  WHERE period BETWEEN 202508 AND 202608 AND (CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END) IS NOT NULL GROUP BY 1
),
demo AS (
  SELECT DISTINCT period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, income, instalments_paid, contribution_balance FROM demographics
  WHERE year(loaded_at) * 12 + month(loaded_at) - 1 = (SELECT m FROM resolved WHERE grp = 'demographics')
    AND (CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END) IN (SELECT member_id FROM population)
),
ten AS (
  SELECT DISTINCT period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, tenure_years FROM tenure
  WHERE year(loaded_at) * 12 + month(loaded_at) - 1 = (SELECT m FROM resolved WHERE grp = 'demographics')
),
demographics_extract AS (
  SELECT DISTINCT d.period, d.member_id, d.income, d.instalments_paid, d.contribution_balance, t.tenure_years, w.withdrawal_intents
  FROM demo d JOIN ten t ON d.period = t.period AND d.member_id = t.member_id
  LEFT JOIN wd w ON w.member_id = d.member_id
),
demo_survivor AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY period DESC, income NULLS FIRST, instalments_paid NULLS FIRST,
      contribution_balance NULLS FIRST, tenure_years NULLS FIRST, withdrawal_intents NULLS FIRST) AS rn
    FROM demographics_extract
  ) WHERE rn = 1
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
bref AS (SELECT coalesce(max(period), '202608') AS p FROM billing WHERE period < '202609'),
bwin AS (SELECT *, (CAST(left(p, 4) AS INTEGER) * 12 + CAST(right(p, 2) AS INTEGER) - 1) AS ref_m FROM bref),
brows AS (
  SELECT b.* FROM billing b, bwin
  WHERE b.period BETWEEN printf('%04d%02d', (bwin.ref_m - 5) // 12, (bwin.ref_m - 5) % 12 + 1) AND bwin.p
),
bagg AS (
  SELECT member_id, coalesce(CAST(sum(billed) AS DOUBLE), 0) / 6 AS avg_billed,
    coalesce(CAST(sum(paid) AS DOUBLE), 0) / 6 AS paid_raw, coalesce(CAST(avg(overdue) AS DOUBLE), 0) AS avg_overdue
  FROM brows GROUP BY member_id
),
bill_avg AS (
  SELECT member_id, avg_billed, avg_overdue,
    CASE WHEN paid_raw < 0 THEN 0.0 WHEN paid_raw > avg_billed THEN avg_billed ELSE paid_raw END AS avg_paid
  FROM bagg
), history AS (
  SELECT period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, count(DISTINCT product_group) AS product_count
  FROM holdings
  WHERE year(loaded_at) * 12 + month(loaded_at) - 1 BETWEEN (SELECT m FROM resolved WHERE grp = 'holdings') - 11
                                                       AND (SELECT m FROM resolved WHERE grp = 'holdings')
    AND is_held = 1 AND product_group IS NOT NULL
    AND (CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END) IN (SELECT member_id FROM population)
  GROUP BY 1, 2
),
href AS (SELECT coalesce(max(period), '202608') AS p FROM history WHERE period < '202609'),
lagged AS (
  SELECT member_id, period, product_count, lag(product_count) OVER (PARTITION BY member_id ORDER BY period) AS prev
  FROM history
),
rises AS (
  SELECT member_id, max(CAST(left(period, 4) AS INTEGER) * 12 + CAST(right(period, 2) AS INTEGER) - 1) AS last_rise
  FROM lagged WHERE product_count > prev GROUP BY member_id
),
pc AS (
  SELECT period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, count(DISTINCT product_group) AS product_count
  FROM holdings
  WHERE year(loaded_at) * 12 + month(loaded_at) - 1 = (SELECT m FROM resolved WHERE grp = 'holdings')
    AND is_held = 1 AND product_group IS NOT NULL
    AND (CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END) IN (SELECT member_id FROM population)
  GROUP BY 1, 2
),
pc_survivor AS (
  SELECT member_id, product_count FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY period DESC, product_count NULLS FIRST) AS rn FROM pc
  ) WHERE rn = 1
), inactivity AS (
  SELECT member_id,
    CASE WHEN status_changed_at IS NULL THEN NULL ELSE CAST(trunc(
      (year(TIMESTAMP '2026-09-15') - year(status_changed_at)) * 12 + (9 - month(status_changed_at))
      + CASE WHEN day(status_changed_at) = 15 THEN 0
             ELSE (15 - day(status_changed_at)) / 31.0
                  - (epoch(status_changed_at) - epoch(date_trunc('day', status_changed_at))) / 86400.0 / 31.0 END) AS INTEGER) END
      AS months_inactive
  FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY created_at DESC NULLS FIRST, row_id) AS rn
    FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, row_id, status_changed_at, created_at FROM status_history)
    WHERE member_id IN (SELECT member_id FROM population)
  ) WHERE rn = 1
),
plan AS (
  SELECT member_id, CAST(sum(capitalized_value) AS DOUBLE) AS capitalized_value,
    CAST((year(max(matures_at)) * 12 + month(max(matures_at))) - (2026 * 12 + 9) AS INTEGER) AS months_to_maturity
  FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, capitalized_value, matures_at FROM plans
        WHERE loaded_at >= TIMESTAMP '2026-07-01' AND loaded_at < TIMESTAMP '2026-08-01')
  WHERE member_id IN (SELECT member_id FROM population) GROUP BY member_id
),
react AS (
  SELECT member_id, count(*) AS reactivation_count,
    max(CAST(left(period, 4) AS INTEGER) * 12 + CAST(right(period, 2) AS INTEGER) - 1) AS last_m
  FROM (SELECT DISTINCT strftime(reactivated_on, '%Y%m') AS period, CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM reactivations
        WHERE reactivated_on IS NOT NULL AND reactivated_on < DATE '2026-09-01')
  GROUP BY member_id
),
tick AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(member_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(member_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id, count(*) AS ticket_count FROM tickets
  WHERE created_at BETWEEN TIMESTAMP '2025-09-15 00:00:00' AND TIMESTAMP '2026-09-15 00:00:00'
    AND category IN ('Request', 'Petition', 'Petiti¢n', 'Right of Petition', 'Regulator Request',
                     'Claim', 'Complaint', 'Claim Simple Risk', 'Claim Priority Risk', 'Claim Vital Risk', 'Life Risk Case')
  GROUP BY 1
),
keys AS (SELECT DISTINCT period, member_id FROM population),
features AS (
SELECT k.period, k.member_id,
  i.months_inactive,
  coalesce(b.avg_billed, 0.0) AS avg_billed,
  coalesce(b.avg_paid, 0.0) AS avg_paid,
  coalesce(b.avg_overdue, 0.0) AS avg_overdue,
  coalesce(CASE WHEN b.avg_overdue + b.avg_billed > 0 THEN b.avg_overdue / (b.avg_overdue + b.avg_billed) ELSE 0.0 END, 0.0) AS overdue_share,
  CASE WHEN d.member_id IS NULL THEN NULL ELSE coalesce(d.withdrawal_intents, 0) END AS withdrawal_intents,
  coalesce(pcs.product_count, 0) AS product_count,
  CAST(coalesce(
      CAST(coalesce(s.is_bank IN ('Si', 'SI', 'si', '1'), false) AS INTEGER)
    + CAST(coalesce(s.is_health IN ('Si', 'SI', 'si', '1'), false) AS INTEGER)
    + CAST(coalesce(s.is_insurance IN ('Si', 'SI', 'si', '1'), false) AS INTEGER)
    + CAST(coalesce(s.is_other IN ('Si', 'SI', 'si', '1'), false) AS INTEGER), 0) AS INTEGER) AS company_count,
  CASE WHEN d.income IS NULL OR d.income = 0 OR s.benefit_value IS NULL THEN NULL
       WHEN round_even(s.benefit_value / d.income, 3) < 0 THEN NULL
       ELSE round_even(s.benefit_value / d.income, 3) END AS benefit_to_income,
  s.total_events,
  pl.capitalized_value,
  CASE WHEN pl.months_to_maturity IS NULL THEN NULL WHEN pl.months_to_maturity BETWEEN 0 AND 90 THEN 1 ELSE 0 END AS near_maturity,
  coalesce(CAST((2026 * 12 + 8) - r.last_m AS DOUBLE), d.tenure_years * 12) AS months_since_reactivation,
  CAST(coalesce((SELECT CAST(left(p, 4) AS INTEGER) * 12 + CAST(right(p, 2) AS INTEGER) - 1 FROM href) - ri.last_rise, 12) AS INTEGER) AS months_since_upgrade,
  CASE WHEN s.member_id IS NULL THEN NULL ELSE coalesce(s.branch_visits, 0.0) END AS branch_visits,
  t.ticket_count,
  CASE WHEN d.tenure_years IS NULL THEN NULL WHEN d.tenure_years = 0 THEN 0.0
       WHEN round_even(d.instalments_paid / (d.tenure_years * 12.0), 3) > 1 THEN 1.0
       ELSE round_even(d.instalments_paid / (d.tenure_years * 12.0), 3) END AS paid_ratio,
  coalesce(r.reactivation_count, 0) AS reactivation_count,
  CASE WHEN s.clv_range IS NULL OR strpos(s.clv_range, '.') = 0 THEN NULL
       ELSE regexp_replace(split_part(s.clv_range, '.', 2), '^\s+|\s+$', '', 'g') END AS clv_label,
  d.contribution_balance,
  CASE WHEN s.member_id IS NULL THEN NULL ELSE CAST(coalesce(starts_with(lower(regexp_replace(s.alert_payment_habit, '^\s+|\s+$', '', 'g')), 'con alerta'), false) AS INTEGER) END AS alert_payment_habit,
  CASE WHEN s.member_id IS NULL THEN NULL ELSE CAST(coalesce(starts_with(lower(regexp_replace(s.alert_credit_status, '^\s+|\s+$', '', 'g')), 'con alerta'), false) AS INTEGER) END AS alert_credit_status,
  CASE WHEN s.member_id IS NULL THEN NULL ELSE CAST(coalesce(starts_with(lower(regexp_replace(s.alert_payment_capacity, '^\s+|\s+$', '', 'g')), 'con alerta'), false) AS INTEGER) END AS alert_payment_capacity
FROM keys k
LEFT JOIN inactivity i USING (member_id)
LEFT JOIN bill_avg b USING (member_id)
LEFT JOIN demo_survivor d USING (member_id)
LEFT JOIN pc_survivor pcs USING (member_id)
LEFT JOIN profile_survivor s USING (member_id)
LEFT JOIN plan pl USING (member_id)
LEFT JOIN react r USING (member_id)
LEFT JOIN rises ri USING (member_id)
LEFT JOIN tick t USING (member_id)
)
SELECT extract, rows FROM (
SELECT 'population' AS extract, '202609' AS period, count(*) AS rows FROM population
UNION ALL SELECT 'product_counts', '202609', count(*) FROM pc
UNION ALL SELECT 'product_history', '202609', count(*) FROM history
UNION ALL SELECT 'profile', '202609', count(*) FROM profile
UNION ALL SELECT 'demographics', '202609', count(*) FROM demographics_extract
UNION ALL SELECT 'reactivations', '202609', coalesce(sum(r.reactivation_count), 0) FROM react r WHERE r.member_id IN (SELECT member_id FROM population)
UNION ALL SELECT 'billing', '202609', count(*) FROM billing
UNION ALL SELECT 'plans', '202609', count(*) FROM plan
UNION ALL SELECT 'tickets', '202609', count(*) FROM tick t WHERE t.member_id IN (SELECT member_id FROM population)
UNION ALL SELECT 'inactivity', '202609', count(*) FROM inactivity
UNION ALL SELECT 'clv', '202609', count(*) FROM profile_survivor
)
