WITH runs AS (
    SELECT DISTINCT job_run_id, job_name, total_start_time AS started_at,
           coalesce(total_end_time, error_time) AS stopped_at
    FROM etl_job_log
    WHERE stopped_at > started_at
)
SELECT a.*, count(*) AS overlap_count
FROM runs a
JOIN runs b ON b.job_name = a.job_name AND b.job_run_id <> a.job_run_id
           AND b.started_at < a.stopped_at AND a.started_at < b.stopped_at
GROUP BY ALL
