-- Distinct raw member ids per scored source and load month (holdings: held rows only).
WITH rows AS (
  SELECT 'holdings' AS source, loaded_at, member_id FROM holdings WHERE is_held = 1
  UNION ALL SELECT 'profiles', loaded_at, member_id FROM profiles
  UNION ALL SELECT 'demographics', loaded_at, member_id FROM demographics
  UNION ALL SELECT 'invoices', loaded_at, member_id FROM invoices
  UNION ALL SELECT 'payments', loaded_at, member_id FROM payments
)
SELECT source, strftime(loaded_at, '%Y%m') AS load_month, count(DISTINCT member_id) AS n_members
FROM rows WHERE member_id IS NOT NULL GROUP BY 1, 2
