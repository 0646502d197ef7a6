SELECT job_name, timezone('Asia/Seoul', total_start_time)::DATE AS run_date,
       count(*) AS run_count,
       count(*) FILTER (error_id IS NULL) AS succeeded,
       count(error_id) AS failed,
       count(*) FILTER (error_id = 'ERROR_010') AS extract_errors,
       count(*) FILTER (error_id = 'ERROR_020') AS landing_errors,
       count(*) FILTER (error_id = 'ERROR_030') AS warehouse_errors,
       count(*) FILTER (error_id = 'ERROR_040') AS mart_errors
FROM (SELECT DISTINCT * FROM etl_job_log)
GROUP BY ALL
