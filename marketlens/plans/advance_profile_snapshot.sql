-- Previous profiles with changed users replaced by their current rows.
WITH changed AS (
    SELECT c.* FROM profiles_current c
    LEFT JOIN profiles_previous p ON c.user_id = p.user_id
    WHERE NOT coalesce(c.key = p.key, false)
)
SELECT * FROM profiles_previous WHERE user_id NOT IN (SELECT user_id FROM changed WHERE user_id IS NOT NULL)
UNION ALL
SELECT * FROM changed
