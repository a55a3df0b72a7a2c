SELECT 'fact_sales' AS fact, strftime(order_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS "rows"
FROM fact_sales_rows GROUP BY 2
UNION ALL
SELECT 'fact_rental', strftime(rental_date, '%Y-%m'), CAST(count(*) AS BIGINT) FROM fact_rental_rows GROUP BY 2
