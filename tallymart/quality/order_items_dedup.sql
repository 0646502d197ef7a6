SELECT *, count(*) OVER (PARTITION BY order_id, item_id) AS variants,
       coalesce((copies - 1)::DECIMAL(10, 0) * quantity * unit_price::DECIMAL(20, 2), 0)
           ::DECIMAL(38, 4) AS excess_amount
FROM (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL)
