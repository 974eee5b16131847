-- Hits with the stitched person id; a visitor with k mapping rows yields k rows.
SELECT h.event_id, h.visitor_id,
       coalesce(m.user_id, h.visitor_id) AS stitched_id,
       h.event_time_utc, h.referrer_url_querystring
FROM web_hits h
LEFT JOIN visitor_map m ON h.visitor_id = m.visitor_id
