WITH states AS (
    SELECT order_id, NULL AS change_id, NULL AS changed_at,
           struct_pack(customer_id, salesman_id, order_date) AS state
    FROM order_headers
    UNION
    SELECT order_id, change_id, changed_at,
           CASE WHEN change_type <> 'D' THEN struct_pack(customer_id, salesman_id, order_date) END
    FROM order_header_changes
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
),
stretches AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY order_id
                                     ORDER BY change_id NULLS FIRST) AS valid_to
    FROM turns
)
SELECT order_id,
       (row_number() OVER (PARTITION BY order_id
                           ORDER BY change_id NULLS FIRST))::INT AS version_no,
       state.*, changed_at AS valid_from, valid_to
FROM stretches
WHERE state IS NOT NULL
