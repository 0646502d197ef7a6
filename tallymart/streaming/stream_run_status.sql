SELECT job_run_id, arg_min(job_name, event_id) AS job_name,
       CASE WHEN bool_or(event_type IN ('extract_error', 'landing_error', 'dw_error', 'dm_error'))
                THEN 'FAILED'
            WHEN bool_or(event_type = 'total_end') THEN 'SUCCEEDED'
            ELSE 'RUNNING' END AS run_status,
       CASE WHEN bool_or(event_type = 'dm_start') THEN 'dm'
            WHEN bool_or(event_type = 'dw_start') THEN 'dw'
            WHEN bool_or(event_type = 's3_start') THEN 's3' END AS stage_reached,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(DISTINCT event_id) AS event_count
FROM run_events
GROUP BY job_run_id
