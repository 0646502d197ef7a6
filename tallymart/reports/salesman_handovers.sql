SELECT customer_id, order_id, order_date, salesman_id AS to_salesman_id,
       lag(salesman_id) OVER in_time AS from_salesman_id,
       lag(order_date) OVER in_time AS last_served
FROM order_headers
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND salesman_id <> 0
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_id)
QUALIFY to_salesman_id <> from_salesman_id
