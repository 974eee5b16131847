-- The ledger plus one row per unloaded landed file, loaded at 2025-01-01T00:00Z.
WITH cursor AS (
    SELECT max(object_key) FILTER (WHERE last_modified_utc = (SELECT max(last_modified_utc) FROM load_ledger)) AS k
    FROM load_ledger
)
SELECT object_key, last_modified_utc, loaded_at_utc FROM load_ledger
UNION ALL
SELECT DISTINCT f.object_key, f.last_modified_utc, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS loaded_at_utc
FROM feed_lines f, cursor c
WHERE c.k IS NULL OR f.object_key COLLATE "C" > c.k COLLATE "C"
