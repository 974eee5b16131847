WITH RECURSIVE links AS (
    SELECT DISTINCT visitor_id, user_id FROM visitor_map WHERE user_id IS NOT NULL
), reached AS (
    SELECT visitor_id, user_id FROM links
    UNION
    SELECT r.visitor_id, onward.user_id
    FROM reached r JOIN links back ON r.user_id = back.user_id JOIN links onward ON back.visitor_id = onward.visitor_id
), known AS (
    SELECT visitor_id, min(user_id) AS person_id, count(*) AS n_users FROM reached GROUP BY visitor_id
)
SELECT v.visitor_id, coalesce(k.person_id, v.visitor_id) AS person_id, coalesce(k.n_users, 0) AS n_users,
       CASE WHEN k.person_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY k.person_id) END AS n_visitors
FROM (SELECT DISTINCT visitor_id FROM visitor_map) v LEFT JOIN known k ON v.visitor_id = k.visitor_id
