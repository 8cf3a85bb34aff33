-- Completed years from birthday to 2025-01-01.
SELECT customer_id, CAST(date_part('year', age(TIMESTAMP '2025-01-01', CAST(customer_birthday AS TIMESTAMP))) AS INTEGER) AS age_years
FROM d_customer
