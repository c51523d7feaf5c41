-- Canonical id of every distinct raw member id over the twelve source tables.
WITH raw AS (
  SELECT member_id AS raw_id FROM membership UNION SELECT member_id FROM holdings
  UNION SELECT member_id FROM profiles UNION SELECT member_id FROM demographics
  UNION SELECT member_id FROM tenure UNION SELECT member_id FROM withdrawals
  UNION SELECT member_id FROM invoices UNION SELECT member_id FROM payments
  UNION SELECT member_id FROM plans UNION SELECT member_id FROM tickets
  UNION SELECT member_id FROM status_history UNION SELECT member_id FROM reactivations
)
SELECT raw_id, CASE WHEN regexp_full_match(regexp_replace(raw_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(TRY_CAST(regexp_replace(regexp_replace(raw_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) AS VARCHAR) WHEN regexp_full_match(regexp_replace(raw_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(raw_id, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(raw_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(raw_id, '^\s+|\s+$', '', 'g') AS DOUBLE)) < 9.2e18 THEN CAST(CAST(TRY_CAST(regexp_replace(raw_id, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR) END AS member_id FROM raw WHERE raw_id IS NOT NULL
