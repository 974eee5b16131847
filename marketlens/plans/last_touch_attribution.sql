-- Successful orders with their user's latest kept touch in the 30 days before the order.
WITH touches AS (
WITH candidates AS (
    SELECT h.event_id,
           coalesce(m.user_id, h.visitor_id) AS stitched_id,
           h.event_time_utc,
           CASE WHEN strpos(h.referrer_url_querystring, 'utm_source=') > 0
                THEN nullif(split_part(substr(h.referrer_url_querystring, strpos(h.referrer_url_querystring, 'utm_source=') + 11), '&', 1), '') END AS utm_source,
           CASE WHEN strpos(h.referrer_url_querystring, 'utm_campaign=') > 0
                THEN nullif(split_part(substr(h.referrer_url_querystring, strpos(h.referrer_url_querystring, 'utm_campaign=') + 13), '&', 1), '') END AS utm_campaign,
           CASE WHEN strpos(h.referrer_url_querystring, 'utm_medium=') > 0
                THEN nullif(split_part(substr(h.referrer_url_querystring, strpos(h.referrer_url_querystring, 'utm_medium=') + 11), '&', 1), '') END AS utm_medium,
           CASE WHEN strpos(h.referrer_url_querystring, 'utm_content=') > 0
                THEN nullif(split_part(substr(h.referrer_url_querystring, strpos(h.referrer_url_querystring, 'utm_content=') + 12), '&', 1), '') END AS utm_content,
           CASE WHEN strpos(h.referrer_url_querystring, 'utm_term=') > 0
                THEN nullif(split_part(substr(h.referrer_url_querystring, strpos(h.referrer_url_querystring, 'utm_term=') + 9), '&', 1), '') END AS utm_term
    FROM web_hits h
    LEFT JOIN visitor_map m ON h.visitor_id = m.visitor_id
    WHERE h.referrer_url_querystring LIKE '%utm_%'
), flagged AS (
    SELECT *,
           floor(epoch(event_time_utc) / 3600) - floor(epoch(lag(event_time_utc) OVER (
               PARTITION BY stitched_id, utm_source ORDER BY event_time_utc, event_id)) / 3600) AS hours_since_prev
    FROM candidates
)
SELECT event_id, stitched_id, event_time_utc, utm_source, utm_campaign, utm_medium, utm_content, utm_term
FROM flagged
WHERE hours_since_prev IS NULL OR hours_since_prev >= 24
)
SELECT o.order_id, o.user_id, o.submitted_at_utc, o.amount,
       CASE WHEN t.event_time_utc >= o.submitted_at_utc - INTERVAL 30 DAY THEN t.utm_source END AS utm_source,
       CASE WHEN t.event_time_utc >= o.submitted_at_utc - INTERVAL 30 DAY THEN t.utm_medium END AS utm_medium,
       CASE WHEN t.event_time_utc >= o.submitted_at_utc - INTERVAL 30 DAY THEN t.utm_campaign END AS utm_campaign,
       CASE WHEN t.event_time_utc >= o.submitted_at_utc - INTERVAL 30 DAY THEN t.event_time_utc END AS touch_time
FROM (SELECT order_id, max(user_id) AS user_id, min(submitted_at_utc) AS submitted_at_utc, max(amount) AS amount
      FROM shop_orders WHERE status = 'received' GROUP BY order_id HAVING max(user_id) IS NOT NULL) o
ASOF LEFT JOIN (SELECT * FROM touches WHERE stitched_id IS NOT NULL) t
  ON CAST(o.user_id AS VARCHAR) = t.stitched_id AND o.submitted_at_utc >= t.event_time_utc
