-- One row per data-test result of each run's latest tests document.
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
)
SELECT * FROM tests
