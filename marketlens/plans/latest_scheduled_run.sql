-- The newest scheduled run among job 70101's last ten runs.
WITH chosen AS (
    SELECT * FROM (
        SELECT * FROM job_runs WHERE job_id = 70101 ORDER BY created_at DESC, run_id DESC LIMIT 10) r
    WHERE is_scheduled
    ORDER BY should_start_at DESC NULLS LAST, run_id DESC
    LIMIT 1
)
SELECT run_id, job_id, href, created_at, should_start_at, started_at, is_scheduled FROM chosen
