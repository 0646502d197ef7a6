WITH compared AS (
    SELECT o.customer_id IS NOT NULL AS in_old, n.customer_id IS NOT NULL AS in_new,
           o.name IS DISTINCT FROM n.name
               OR o.credit_limit IS DISTINCT FROM n.credit_limit AS differs
    FROM customers o
    FULL JOIN customers_next n ON n.customer_id = o.customer_id
)
SELECT count(*) FILTER (in_new) AS ingest_cnt,
       count(*) FILTER (NOT in_old) AS insert_cnt,
       count(*) FILTER (in_old AND in_new AND differs) AS update_cnt,
       count(*) FILTER (NOT in_new) AS delete_cnt,
       count(*) FILTER (in_old AND in_new AND NOT differs) AS unchanged_cnt
FROM compared
