-- In upper case, ß is SS. Spark knows that, but DuckDB has to be told.
WITH named AS (
    SELECT customer_id, name, count(order_id) AS order_count,
           upper(trim(regexp_replace(replace(name, 'ß', 'ss'), ' +', ' ', 'g'), ' ')) AS plain_name
    FROM customers
    LEFT JOIN order_headers USING (customer_id)
    GROUP BY customer_id, name
)
SELECT customer_id, name, order_count,
       first_value(customer_id) OVER (PARTITION BY plain_name
                                      ORDER BY order_count DESC, customer_id) AS main_customer_id,
       count(*) OVER (PARTITION BY plain_name) AS group_size
FROM named
WHERE plain_name <> ''
QUALIFY group_size > 1
