WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY job_name
                                 ORDER BY total_start_time, job_run_id) AS place
    FROM (SELECT DISTINCT * FROM etl_job_log)
),
streaks AS (
    SELECT job_name, min(place) AS first_place, max(place) AS last_place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY job_name ORDER BY place) AS streak
          FROM runs WHERE error_id IS NOT NULL)
    GROUP BY job_name, streak
)
SELECT s.job_name, f.job_run_id AS first_run_id, f.error_id AS first_error_id,
       f.total_start_time AS started_at, last_place - first_place + 1 AS failed_runs,
       r.job_run_id AS recovery_run_id, r.total_end_time AS recovered_at
FROM streaks s
JOIN runs f ON f.job_name = s.job_name AND f.place = first_place
LEFT JOIN runs r ON r.job_name = s.job_name AND r.place = last_place + 1
