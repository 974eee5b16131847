-- The five UTM fields of every hit's landing query string.
SELECT event_id,
       CASE WHEN strpos(referrer_url_querystring, 'utm_source=') > 0
                THEN nullif(split_part(substr(referrer_url_querystring, strpos(referrer_url_querystring, 'utm_source=') + 11), '&', 1), '') END AS utm_source,
       CASE WHEN strpos(referrer_url_querystring, 'utm_medium=') > 0
                THEN nullif(split_part(substr(referrer_url_querystring, strpos(referrer_url_querystring, 'utm_medium=') + 11), '&', 1), '') END AS utm_medium,
       CASE WHEN strpos(referrer_url_querystring, 'utm_campaign=') > 0
                THEN nullif(split_part(substr(referrer_url_querystring, strpos(referrer_url_querystring, 'utm_campaign=') + 13), '&', 1), '') END AS utm_campaign,
       CASE WHEN strpos(referrer_url_querystring, 'utm_content=') > 0
                THEN nullif(split_part(substr(referrer_url_querystring, strpos(referrer_url_querystring, 'utm_content=') + 12), '&', 1), '') END AS utm_content,
       CASE WHEN strpos(referrer_url_querystring, 'utm_term=') > 0
                THEN nullif(split_part(substr(referrer_url_querystring, strpos(referrer_url_querystring, 'utm_term=') + 9), '&', 1), '') END AS utm_term
FROM web_hits
