-- Key and time of the most recently modified loaded file; ties go to the greatest key.
SELECT max(object_key) FILTER (WHERE last_modified_utc = (SELECT max(last_modified_utc) FROM load_ledger)) AS object_key,
       max(last_modified_utc) AS last_modified_utc
FROM load_ledger
