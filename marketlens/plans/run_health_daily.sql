-- Daily health per job.
WITH latest_models AS (
    SELECT run_id, document FROM (
        SELECT run_id, document,
               row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, document DESC) AS rn
        FROM run_artifacts WHERE kind = 'models') d
    WHERE rn = 1
), model_items AS (
    SELECT unnest(from_json(json_extract(CASE WHEN json_valid(document) THEN document END, '$.data.models'),
                            '[{"runId":"BIGINT","jobId":"BIGINT","uniqueId":"VARCHAR","name":"VARCHAR","description":"VARCHAR","schema":"VARCHAR","error":"VARCHAR","status":"VARCHAR","skip":"BOOLEAN","compileStartedAt":"VARCHAR","compileCompletedAt":"VARCHAR","executeStartedAt":"VARCHAR","executeCompletedAt":"VARCHAR","runGeneratedAt":"VARCHAR","executionTime":"DOUBLE","runElapsedTime":"DOUBLE"}]')) AS m
    FROM latest_models
), models AS (
    SELECT m.runId AS run_id, m.jobId AS job_id, m.uniqueId AS unique_id, m.name AS name, m.description AS description,
           m.schema AS schema, m.error AS error, m.status AS status, m.skip AS skip,
           TRY_CAST(m.compileStartedAt AS TIMESTAMPTZ) AS compile_started_at,
           TRY_CAST(m.compileCompletedAt AS TIMESTAMPTZ) AS compile_completed_at,
           TRY_CAST(m.executeStartedAt AS TIMESTAMPTZ) AS execute_started_at,
           TRY_CAST(m.executeCompletedAt AS TIMESTAMPTZ) AS execute_completed_at,
           TRY_CAST(m.runGeneratedAt AS TIMESTAMPTZ) AS run_generated_at,
           m.executionTime AS execution_time, m.runElapsedTime AS run_elapsed_time
    FROM model_items
), latest_tests AS (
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
), m AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (WHERE status = 'error') AS e, count(*) FILTER (WHERE skip) AS s
    FROM models GROUP BY run_id
), t AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (WHERE fail) AS f, count(*) FILTER (WHERE warn) AS w
    FROM tests GROUP BY run_id
), has_models AS (
    SELECT DISTINCT run_id FROM run_artifacts
    WHERE kind = 'models'
      AND coalesce(json_type(json_extract(CASE WHEN json_valid(document) THEN document END, '$.data')) = 'OBJECT', false)
)
SELECT CAST(r.created_at AT TIME ZONE 'UTC' AS DATE) AS day, r.job_id,
       count(*) AS n_runs, count(*) FILTER (WHERE r.is_scheduled) AS n_scheduled,
       CAST(coalesce(sum(m.n), 0) AS BIGINT) AS n_models, CAST(coalesce(sum(m.e), 0) AS BIGINT) AS n_model_errors,
       CAST(coalesce(sum(m.s), 0) AS BIGINT) AS n_model_skipped,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS n_tests, CAST(coalesce(sum(t.f), 0) AS BIGINT) AS n_test_fail,
       CAST(coalesce(sum(t.w), 0) AS BIGINT) AS n_test_warn,
       count(*) FILTER (WHERE h.run_id IS NULL) AS n_runs_without_models
FROM job_runs r
LEFT JOIN m ON r.run_id = m.run_id
LEFT JOIN t ON r.run_id = t.run_id
LEFT JOIN has_models h ON r.run_id = h.run_id
GROUP BY 1, 2
