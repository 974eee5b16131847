-- Typed records of the landed lines that are one JSON object (blank and bad lines left out).
SELECT object_key,
       line_no,
       json_extract_string(j, '$.event_uid') AS event_uid,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.eventtime'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(j, '$.eventtime') AS BIGINT) END AS eventtime,
       json_extract_string(j, '$.visitor') AS visitor,
       json_extract_string(j, '$.event_name') AS event_name,
       json_extract_string(j, '$.page_url') AS page_url,
       TRY_CAST(json_extract_string(j, '$.value') AS DOUBLE) AS value,
       TRY_CAST(json_extract_string(j, '$.consent') AS BOOLEAN) AS consent,
       json_extract_string(j, '$.device.os') AS device_os,
       json_extract_string(j, '$.device.app_version') AS app_version
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM feed_lines) l
WHERE NOT regexp_full_match(line, '\s*')
  AND json_type(j) = 'OBJECT'
