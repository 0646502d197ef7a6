WITH unfinished AS (
    SELECT job_run_id, arg_min(job_name, event_id) AS job_name, min(event_time) AS started_at,
           last(event_type ORDER BY event_time, event_id) AS last_event_type,
           max(event_time) AS last_event_time
    FROM run_events
    ANTI JOIN etl_job_log USING (job_run_id)
    GROUP BY job_run_id
    HAVING NOT bool_or(
        event_type IN ('total_end', 'extract_error', 'landing_error', 'dw_error', 'dm_error'))
),
usual AS (
    SELECT job_name, list(micros ORDER BY micros)[(95 * count(*) + 99) // 100] AS usual_micros
    FROM (SELECT DISTINCT job_run_id, job_name,
                 epoch_us(total_end_time) - epoch_us(total_start_time) AS micros
          FROM etl_job_log)
    WHERE micros >= 0
    GROUP BY job_name
)
SELECT *,
       (SELECT epoch_us(max(event_time)) FROM run_events) - epoch_us(started_at) AS running_micros
FROM unfinished
LEFT JOIN usual USING (job_name)
WHERE running_micros > coalesce(usual_micros, epoch_us(INTERVAL 1 DAY))
