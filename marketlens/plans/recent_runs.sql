-- The ten newest runs of job 70101.
SELECT run_id, job_id, href, created_at, should_start_at, started_at, is_scheduled
FROM job_runs WHERE job_id = 70101
ORDER BY created_at DESC, run_id DESC
LIMIT 10
