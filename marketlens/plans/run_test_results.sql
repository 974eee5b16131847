-- Data-test outcomes of the reported run of job 70101.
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
), chosen AS (
    SELECT * FROM (
        SELECT * FROM job_runs WHERE job_id = 70101 ORDER BY created_at DESC, run_id DESC LIMIT 10) r
    WHERE is_scheduled
    ORDER BY should_start_at DESC NULLS LAST, run_id DESC
    LIMIT 1
)
SELECT t.run_id, t.job_id, t.name, t.description, t.state, t.column_name, t.status, t.error, t.fail, t.warn, t.skip,
       c.href, TRY_CAST(c.started_at AS TIMESTAMPTZ) AS run_started_at,
       CASE WHEN starts_with(t.name, 'unique_') THEN 'Unique'
            WHEN starts_with(t.name, 'not_null_') THEN 'Not Null'
            WHEN starts_with(t.name, 'accepted_values_') THEN 'Accepted Values'
            WHEN starts_with(t.name, 'relationships_') THEN 'Relationships'
            ELSE 'Custom' END AS test_type,
       CASE WHEN (CASE WHEN starts_with(t.name, 'unique_') THEN replace(t.name, 'unique_', '')
            WHEN starts_with(t.name, 'not_null_') THEN replace(t.name, 'not_null_', '')
            WHEN starts_with(t.name, 'accepted_values_') THEN replace(t.name, 'accepted_values_', '')
            WHEN starts_with(t.name, 'relationships_') THEN replace(t.name, 'relationships_', '') END) IS NULL THEN t.name
            WHEN t.column_name IS NULL THEN CASE WHEN starts_with(t.name, 'unique_') THEN replace(t.name, 'unique_', '')
            WHEN starts_with(t.name, 'not_null_') THEN replace(t.name, 'not_null_', '')
            WHEN starts_with(t.name, 'accepted_values_') THEN replace(t.name, 'accepted_values_', '')
            WHEN starts_with(t.name, 'relationships_') THEN replace(t.name, 'relationships_', '') END
            ELSE regexp_replace(CASE WHEN starts_with(t.name, 'unique_') THEN replace(t.name, 'unique_', '')
            WHEN starts_with(t.name, 'not_null_') THEN replace(t.name, 'not_null_', '')
            WHEN starts_with(t.name, 'accepted_values_') THEN replace(t.name, 'accepted_values_', '')
            WHEN starts_with(t.name, 'relationships_') THEN replace(t.name, 'relationships_', '') END, '_' || '\Q' || t.column_name || '\E' || '(__|$)(?s:.*)', '') END AS table_name,
       timezone('America/Los_Angeles', TRY_CAST(c.started_at AS TIMESTAMPTZ)) AS run_started_at_pt,
       timezone('America/Los_Angeles', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS updated_at_pt
FROM tests t JOIN chosen c ON t.run_id = c.run_id
