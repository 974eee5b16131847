-- Per landed file: lines, blank, bad, parsed events, events without a time, distinct ids, loaded.
WITH classified AS (
    SELECT object_key, j,
           regexp_full_match(line, '\s*') AS is_blank,
           coalesce(json_type(j) = 'OBJECT', false) AS is_object
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM feed_lines) l
), per_file AS (
    SELECT object_key,
           count(*) AS n_lines,
           count(*) FILTER (WHERE is_blank) AS n_blank,
           count(*) FILTER (WHERE NOT is_blank AND NOT is_object) AS n_bad,
           count(*) FILTER (WHERE NOT is_blank AND is_object) AS n_events,
           count(*) FILTER (WHERE NOT is_blank AND is_object
                            AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.eventtime'), '-?[0-9]+'), false)) AS n_null_time,
           count(DISTINCT CASE WHEN NOT is_blank AND is_object THEN json_extract_string(j, '$.event_uid') END) AS n_ids
    FROM classified
    GROUP BY object_key
)
SELECT p.object_key, p.n_lines, p.n_blank, p.n_bad, p.n_events, p.n_null_time, p.n_ids,
       p.object_key IN (SELECT object_key FROM load_ledger) AS loaded
FROM per_file p
