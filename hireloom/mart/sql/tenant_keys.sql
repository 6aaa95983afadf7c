-- The tenant's keys as hex text: one row for each time it is listed, or one null.
SELECT lower(hex(customer_key)) AS customer_key
FROM (SELECT 'Acme' AS global_nickname) LEFT JOIN dim_customer USING (global_nickname)
