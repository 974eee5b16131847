-- Landed events as warehouse rows: kept fields renamed, epoch milliseconds as UTC instants.
SELECT json_extract_string(j, '$.event_uid') AS event_id,
       make_timestamptz(CASE WHEN regexp_full_match(json_extract_string(j, '$.eventtime'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(j, '$.eventtime') AS BIGINT) END * 1000) AS event_time,
       json_extract_string(j, '$.visitor') AS visitor_id,
       json_extract_string(j, '$.event_name') AS event_name,
       json_extract_string(j, '$.page_url') AS page_url,
       TRY_CAST(json_extract_string(j, '$.value') AS DOUBLE) AS value,
       object_key AS source_key
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM feed_lines) l
WHERE NOT regexp_full_match(line, '\s*')
  AND json_type(j) = 'OBJECT'
