-- Distinct ticket categories and their group; not-applicable and null dropped.
SELECT DISTINCT category,
  CASE
    WHEN category IN ('Request', 'Petition', 'Petiti¢n', 'Right of Petition', 'Regulator Request') THEN 'requests'
    WHEN category IN ('Claim', 'Complaint', 'Claim Simple Risk', 'Claim Priority Risk', 'Claim Vital Risk', 'Life Risk Case') THEN 'complaints'
    WHEN category IN ('Control Bodies', 'Government And Court Requirements') THEN 'external'
    ELSE 'other'
  END AS category_group
FROM tickets WHERE category IS NOT NULL AND category <> 'None / Not Applicable'
