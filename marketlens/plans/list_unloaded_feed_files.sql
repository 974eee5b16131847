-- Landed files whose key sorts after the load cursor (all files without a cursor).
WITH cursor AS (
    SELECT max(object_key) FILTER (WHERE last_modified_utc = (SELECT max(last_modified_utc) FROM load_ledger)) AS k
    FROM load_ledger
)
SELECT DISTINCT f.object_key, f.last_modified_utc
FROM feed_lines f, cursor c
WHERE c.k IS NULL OR f.object_key COLLATE "C" > c.k COLLATE "C"
