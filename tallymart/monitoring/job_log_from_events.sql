WITH steps (event_type, seq) AS (
    VALUES ('extract_error', 10), ('landing_error', 20), ('dw_error', 30), ('dm_error', 40)
),
runs AS (SELECT job_run_id, arg_min(job_name, event_id) AS job_name FROM run_events GROUP BY ALL),
errors AS (
    SELECT job_run_id, seq, detail, event_time
    FROM run_events
    JOIN steps USING (event_type)
    QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY event_time, event_id) = 1
),
spans AS (
    SELECT job_run_id, regexp_extract(event_type, '^(.*)_(start|end)$', 1) AS stage,
           min(event_time) FILTER (ends_with(event_type, '_start')) AS started,
           min(event_time) FILTER (ends_with(event_type, '_end')) AS ended
    FROM run_events
    GROUP BY ALL
),
stages AS (
    SELECT *, epoch_us(ended) - epoch_us(started) AS micros,
           date_diff('day', DATE '1970-01-01', make_timestamp(micros)::DATE) AS whole_days,
           CASE abs(whole_days) WHEN 0 THEN '' WHEN 1 THEN whole_days || ' day, '
                                ELSE whole_days || ' days, ' END
               || replace(strftime(make_timestamp(micros), '%-H:%M:%S.%f'), '.000000', '')
               AS elapsed
    FROM spans
)
SELECT job_name, r.job_run_id, seq, 'DW_MASTER_ETL' AS job_type,
       t.started AS total_start_time, t.ended AS total_end_time, t.elapsed AS total_elapsed_time,
       s.started AS s3_start_time, s.ended AS s3_end_time, s.elapsed AS s3_elapsed_time,
       w.started AS dw_start_time, w.ended AS dw_end_time, w.elapsed AS dw_elapsed_time,
       m.started AS dm_start_time, m.ended AS dm_end_time, m.elapsed AS dm_elapsed_time,
       'ERROR_0' || seq AS error_id, detail AS error_desc, event_time AS error_time,
       'dm_sales' AS main_table
FROM runs r
LEFT JOIN errors e ON e.job_run_id = r.job_run_id
LEFT JOIN stages t ON t.job_run_id = r.job_run_id AND t.stage = 'total'
LEFT JOIN stages s ON s.job_run_id = r.job_run_id AND s.stage = 's3'
LEFT JOIN stages w ON w.job_run_id = r.job_run_id AND w.stage = 'dw'
LEFT JOIN stages m ON m.job_run_id = r.job_run_id AND m.stage = 'dm'
WHERE t.ended IS NOT NULL OR seq IS NOT NULL
