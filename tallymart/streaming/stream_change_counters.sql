SELECT timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS hour_start,
       count(*) AS ingest_cnt,
       count(DISTINCT change_id) FILTER (change_type = 'I') AS insert_cnt,
       count(DISTINCT change_id) FILTER (change_type = 'U') AS update_cnt,
       count(DISTINCT change_id) FILTER (change_type = 'D') AS delete_cnt
FROM order_item_changes
GROUP BY ALL
