SELECT employee_id,
       concat_ws(' ', first_name, last_name) AS full_name,
       replace(regexp_replace(phone, '[0-9]', '*', 'g'), '.', '_') AS phone,
       job_title
FROM employees
