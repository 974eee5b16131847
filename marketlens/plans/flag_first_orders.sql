-- Orders at their user's earliest 'received' time; NULL user ids form one group.
WITH first_received AS (
    SELECT user_id, min(CASE WHEN status = 'received' THEN submitted_at_utc END) AS first_at
    FROM shop_orders
    GROUP BY user_id
)
SELECT o.order_id, o.user_id, o.submitted_at_utc, o.status,
       CASE WHEN f.first_at IS NOT NULL THEN o.submitted_at_utc = f.first_at END AS is_first_order
FROM shop_orders o
LEFT JOIN first_received f ON o.user_id IS NOT DISTINCT FROM f.user_id
