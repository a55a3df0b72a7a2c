, firsts AS (
    SELECT * FROM shop_customer
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY extracted_at) = 1
), lasts AS (
    SELECT * FROM shop_customer
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY extracted_at DESC) = 1
), versions AS (
    SELECT customer_code, count(DISTINCT extracted_at) AS n FROM shop_customer GROUP BY customer_code
)
SELECT f.customer_code, f.email, f.first_name, f.last_name, f.registration_date, l.phone, l.address,
       trim(split_part(l.address, ',', 2), ' ') AS city, CAST(v.n - 1 AS BIGINT) AS changes
FROM firsts f JOIN lasts l USING (customer_code) JOIN versions v USING (customer_code)
