WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY stopped_at, job_run_id) AS place,
           count(*) OVER (PARTITION BY job_name) AS job_runs, max(stopped_at) OVER () AS log_end
    FROM (SELECT DISTINCT job_run_id, job_name, error_id, total_start_time,
                 coalesce(total_end_time, error_time) AS stopped_at
          FROM etl_job_log)
    WHERE stopped_at IS NOT NULL
),
first_successes AS (
    SELECT job_name, min(place) AS first_place, min(stopped_at) AS first_refresh
    FROM runs WHERE error_id IS NULL GROUP BY job_name
),
gaps AS (
    SELECT job_name, stopped_at AS refreshed_at, lead(stopped_at) OVER successes AS next_refresh_at,
           coalesce(lead(place) OVER successes - 1, job_runs) - place AS failed_runs,
           epoch_us(coalesce(next_refresh_at, log_end)) - epoch_us(stopped_at) AS gap_micros
    FROM runs
    WHERE error_id IS NULL
    WINDOW successes AS (PARTITION BY job_name ORDER BY place)
    UNION ALL
    SELECT job_name, NULL, first_refresh, count(*),
           epoch_us(coalesce(first_refresh, log_end)) - epoch_us(min(total_start_time))
    FROM runs LEFT JOIN first_successes USING (job_name)
    WHERE first_place IS NULL OR place < first_place
    GROUP BY job_name, first_refresh, log_end
)
SELECT * FROM gaps WHERE gap_micros > epoch_us(INTERVAL 36 HOURS)
