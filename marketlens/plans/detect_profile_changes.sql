-- Current profiles that are new or whose fingerprint changed or is missing.
SELECT c.*
FROM profiles_current c
LEFT JOIN profiles_previous p ON c.user_id = p.user_id
WHERE NOT coalesce(c.key = p.key, false)
