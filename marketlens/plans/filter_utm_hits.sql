-- Hits whose query string contains 'utm' followed by at least one character.
SELECT event_id, visitor_id, event_time_utc, loaded_at_utc, page_path, referrer_url_querystring
FROM web_hits
WHERE referrer_url_querystring LIKE '%utm_%'
