-- New, repeat and failed orders per UTC month and first-touch source.
WITH first_received AS (
    SELECT user_id, min(CASE WHEN status = 'received' THEN submitted_at_utc END) AS first_at
    FROM shop_orders
    GROUP BY user_id
), flagged AS (
    SELECT o.user_id, o.amount, o.status,
           CASE WHEN f.first_at IS NOT NULL THEN o.submitted_at_utc = f.first_at END AS is_first,
           CAST(date_trunc('month', o.submitted_at_utc AT TIME ZONE 'UTC') AS DATE) AS month,
           m.first_touch_source AS source
    FROM shop_orders o
    LEFT JOIN first_received f ON o.user_id IS NOT DISTINCT FROM f.user_id
    LEFT JOIN members m ON o.user_id = m.user_id
)
SELECT month, source,
       count(CASE WHEN is_first AND user_id IS NOT NULL THEN 1 END) AS n_new_orders,
       count(CASE WHEN NOT is_first AND status = 'received' AND user_id IS NOT NULL THEN 1 END) AS n_repeat_orders,
       count(CASE WHEN status = 'failed' AND user_id IS NOT NULL THEN 1 END) AS n_failed_orders,
       CAST(round(sum(CASE WHEN is_first THEN amount END), 2) AS DECIMAL(28, 2)) AS amt_new_orders,
       CAST(round(sum(CASE WHEN NOT is_first AND status = 'received' THEN amount END), 2) AS DECIMAL(28, 2)) AS amt_repeat_orders,
       CAST(round(sum(CASE WHEN status = 'failed' THEN amount END), 2) AS DECIMAL(28, 2)) AS amt_failed_orders
FROM flagged
GROUP BY month, source
