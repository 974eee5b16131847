-- Every UTM hit with a flag for repeating the person's previous hit from the same source.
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
SELECT event_id, stitched_id, event_time_utc, utm_source,
       coalesce(hours_since_prev < 24, false) AS is_repeat
FROM flagged
