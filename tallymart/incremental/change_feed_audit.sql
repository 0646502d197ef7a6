WITH steps AS (
    SELECT 'order_headers' AS table_name, [order_id] AS row_key,
           NULL AS change_id, NULL AS change_type, 0 AS deliveries,
           [(customer_id, salesman_id, order_date)::VARCHAR] AS key_rows
    FROM order_headers
    UNION ALL
    SELECT 'order_headers', [order_id], change_id, change_type, count(*),
           if(change_type = 'D', NULL, [(customer_id, salesman_id, order_date)::VARCHAR])
    FROM order_header_changes
    GROUP BY ALL
    UNION ALL
    SELECT 'order_items', [order_id, item_id], NULL, NULL, 0,
           list((product_id, quantity, unit_price)::VARCHAR)
    FROM order_items
    GROUP BY order_id, item_id
    UNION ALL
    SELECT 'order_items', [order_id, item_id], change_id, change_type, count(*),
           if(change_type = 'D', NULL, [(product_id, quantity, unit_price)::VARCHAR])
    FROM order_item_changes
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(key_rows) OVER (PARTITION BY table_name, row_key
                                  ORDER BY change_id NULLS FIRST) AS rows_before
    FROM steps
)
SELECT table_name, change_type,
       CASE WHEN key_rows IS NOT DISTINCT FROM rows_before THEN 'unchanged'
            WHEN rows_before IS NULL THEN 'inserted'
            WHEN key_rows IS NULL THEN 'deleted'
            ELSE 'updated' END AS effect,
       count(*) AS change_count, sum(deliveries)::BIGINT AS delivery_count
FROM compared
WHERE change_id IS NOT NULL
GROUP BY ALL
