, k AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, customer_code
    FROM shop_customer WHERE email IS NOT NULL
)
SELECT email_key, CAST(count(*) AS BIGINT) AS codes, list_sort(list(customer_code)) AS customer_codes
FROM k GROUP BY email_key HAVING count(*) >= 2
