, s AS (SELECT * FROM fact_sales_rows WHERE order_status <> 'cancelled'),
r AS (SELECT * FROM fact_rental_rows WHERE rental_status <> 'cancelled'),
j AS (
    SELECT c.customer_code, s.order_code, s.line_total, r.rental_code, r.rental_price
    FROM acc_customer c LEFT JOIN s USING (customer_code) LEFT JOIN r USING (customer_code)
)
SELECT c.customer_code, c.first_name || ' ' || c.last_name AS customer_name,
       trim(split_part(c.address, ',', 2), ' ') AS city, CAST(year(c.registration_date) AS INTEGER) AS cohort_year,
       CAST(count(DISTINCT j.order_code) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(j.line_total), 0) AS DECIMAL(38, 2)) AS sales_ltv,
       CAST(count(DISTINCT j.rental_code) AS BIGINT) AS total_rentals,
       CAST(coalesce(sum(j.rental_price), 0) AS DECIMAL(38, 2)) AS rental_ltv,
       CAST(coalesce(sum(j.line_total), 0) + coalesce(sum(j.rental_price), 0) AS DECIMAL(38, 2)) AS lifetime_value
FROM acc_customer c JOIN j USING (customer_code)
GROUP BY c.customer_code, c.first_name, c.last_name, c.address, c.registration_date
ORDER BY lifetime_value DESC, customer_code
