-- Normalised emails held under two or more exact spellings.
SELECT lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS email_norm,
       CAST(COUNT(DISTINCT customer_email) AS BIGINT) AS variants,
       list_sort(list(customer_id)) AS customer_ids
FROM d_customer WHERE customer_email IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT customer_email) > 1
