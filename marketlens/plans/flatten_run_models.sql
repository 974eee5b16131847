-- One row per model execution of each run's latest models document.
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
)
SELECT * FROM models
