-- In upper case, ß is SS. Spark knows that, but DuckDB has to be told.
WITH edits (column_name, old_value, new_value) AS (
    SELECT 'name', o.name, n.name FROM customers o JOIN customers_next n USING (customer_id)
    UNION ALL
    SELECT 'credit_limit', o.credit_limit::VARCHAR, n.credit_limit::VARCHAR
    FROM customers o JOIN customers_next n USING (customer_id)
)
SELECT column_name,
       CASE WHEN old_value IS NULL THEN 'filled'
            WHEN new_value IS NULL THEN 'emptied'
            WHEN trim(old_value, ' ') = trim(new_value, ' ') THEN 'spacing'
            WHEN upper(replace(trim(old_value, ' '), 'ß', 'ss'))
                 = upper(replace(trim(new_value, ' '), 'ß', 'ss')) THEN 'case'
            ELSE 'value' END AS edit_kind,
       count(*) AS row_count
FROM edits
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL
