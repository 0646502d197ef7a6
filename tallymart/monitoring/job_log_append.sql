WITH steps (event_type, seq) AS (
    VALUES ('extract_error', 10), ('landing_error', 20), ('dw_error', 30), ('dm_error', 40)
),
new_runs AS (
    SELECT job_run_id, arg_min(job_name, event_id) AS job_name,
           min(event_time) FILTER (event_type = 'total_start') AS total_start_time,
           first(seq ORDER BY event_time, event_id) FILTER (seq IS NOT NULL) AS failed_seq
    FROM run_events
    LEFT JOIN steps USING (event_type)
    WHERE job_run_id NOT IN (SELECT job_run_id FROM etl_job_log)
    GROUP BY job_run_id
    HAVING bool_or(event_type = 'total_end' OR seq IS NOT NULL)
)
SELECT job_run_id, job_name, total_start_time, seq, error_id FROM etl_job_log
UNION ALL
SELECT *, 'ERROR_0' || failed_seq FROM new_runs
