WITH runs AS (
    SELECT DISTINCT job_run_id, job_name,
           epoch_us(total_end_time) - epoch_us(total_start_time) AS total,
           epoch_us(s3_end_time) - epoch_us(s3_start_time) AS s3,
           epoch_us(dw_end_time) - epoch_us(dw_start_time) AS dw,
           epoch_us(dm_end_time) - epoch_us(dm_start_time) AS dm
    FROM etl_job_log
),
stages AS (
    SELECT job_name, stage, count(*) AS n, list(micros ORDER BY micros) AS durations
    FROM (UNPIVOT runs ON total, s3, dw, dm INTO NAME stage VALUE micros)
    WHERE micros >= 0
    GROUP BY ALL
)
SELECT job_name, stage, n AS run_count, durations[(n + 1) // 2] AS p50_micros,
       durations[(95 * n + 99) // 100] AS p95_micros, durations[n] AS max_micros
FROM stages
