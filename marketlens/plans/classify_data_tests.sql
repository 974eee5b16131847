-- Test type and tested table of each distinct data test.
WITH latest_tests AS (
    SELECT run_id, document FROM (
        SELECT run_id, document,
               row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, document DESC) AS rn
        FROM run_artifacts WHERE kind = 'tests') d
    WHERE rn = 1
), test_items AS (
    SELECT unnest(from_json(json_extract(CASE WHEN json_valid(document) THEN document END, '$.data.tests'),
                            '[{"runId":"BIGINT","jobId":"BIGINT","name":"VARCHAR","description":"VARCHAR","state":"VARCHAR","columnName":"VARCHAR","status":"VARCHAR","error":"VARCHAR","fail":"BOOLEAN","warn":"BOOLEAN","skip":"BOOLEAN"}]')) AS t
    FROM latest_tests
), tests AS (
    SELECT t.runId AS run_id, t.jobId AS job_id, t.name AS name, t.description AS description, t.state AS state,
           t.columnName AS column_name, t.status AS status, t.error AS error, t.fail AS fail, t.warn AS warn, t.skip AS skip
    FROM test_items
), pairs AS (SELECT DISTINCT name, column_name FROM tests)
SELECT name, column_name,
       CASE WHEN starts_with(name, 'unique_') THEN 'Unique'
            WHEN starts_with(name, 'not_null_') THEN 'Not Null'
            WHEN starts_with(name, 'accepted_values_') THEN 'Accepted Values'
            WHEN starts_with(name, 'relationships_') THEN 'Relationships'
            ELSE 'Custom' END AS test_type,
       CASE WHEN (CASE WHEN starts_with(name, 'unique_') THEN replace(name, 'unique_', '')
            WHEN starts_with(name, 'not_null_') THEN replace(name, 'not_null_', '')
            WHEN starts_with(name, 'accepted_values_') THEN replace(name, 'accepted_values_', '')
            WHEN starts_with(name, 'relationships_') THEN replace(name, 'relationships_', '') END) IS NULL THEN name
            WHEN column_name IS NULL THEN CASE WHEN starts_with(name, 'unique_') THEN replace(name, 'unique_', '')
            WHEN starts_with(name, 'not_null_') THEN replace(name, 'not_null_', '')
            WHEN starts_with(name, 'accepted_values_') THEN replace(name, 'accepted_values_', '')
            WHEN starts_with(name, 'relationships_') THEN replace(name, 'relationships_', '') END
            ELSE regexp_replace(CASE WHEN starts_with(name, 'unique_') THEN replace(name, 'unique_', '')
            WHEN starts_with(name, 'not_null_') THEN replace(name, 'not_null_', '')
            WHEN starts_with(name, 'accepted_values_') THEN replace(name, 'accepted_values_', '')
            WHEN starts_with(name, 'relationships_') THEN replace(name, 'relationships_', '') END, '_' || '\Q' || column_name || '\E' || '(__|$)(?s:.*)', '') END AS table_name
FROM pairs
