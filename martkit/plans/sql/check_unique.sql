SELECT tbl, col, value, CAST(codes AS BIGINT) AS codes FROM (
    SELECT 'breed' AS tbl, 'breed_name' AS col, breed_name AS value, count(DISTINCT breed_code) AS codes
    FROM breed WHERE breed_name IS NOT NULL GROUP BY breed_name
    UNION ALL
    SELECT 'shop_customer', 'email', email, count(DISTINCT customer_code)
    FROM shop_customer WHERE email IS NOT NULL GROUP BY email
) WHERE codes > 1
