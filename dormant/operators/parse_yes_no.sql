-- Every distinct company-flag value and whether it reads as yes.
WITH v AS (
  SELECT is_bank AS raw_value FROM profiles UNION SELECT is_health FROM profiles
  UNION SELECT is_insurance FROM profiles UNION SELECT is_other FROM profiles
)
SELECT raw_value, coalesce(raw_value IN ('Si', 'SI', 'si', '1'), false) AS is_yes FROM v
