, s AS (
    SELECT customer_code, count(DISTINCT order_code) AS n, sum(line_total) AS v
    FROM fact_sales_rows WHERE order_status <> 'cancelled' GROUP BY customer_code
), r AS (
    SELECT customer_code, count(DISTINCT rental_code) AS n, sum(rental_price) AS v
    FROM fact_rental_rows WHERE rental_status <> 'cancelled' GROUP BY customer_code
)
SELECT c.customer_code, c.first_name || ' ' || c.last_name AS customer_name,
       trim(split_part(c.address, ',', 2), ' ') AS city, CAST(year(c.registration_date) AS INTEGER) AS cohort_year,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_orders, CAST(coalesce(s.v, 0) AS DECIMAL(22, 2)) AS sales_ltv,
       CAST(coalesce(r.n, 0) AS BIGINT) AS total_rentals, CAST(coalesce(r.v, 0) AS DECIMAL(20, 2)) AS rental_ltv,
       CAST(coalesce(s.v, 0) + coalesce(r.v, 0) AS DECIMAL(23, 2)) AS lifetime_value
FROM acc_customer c LEFT JOIN s USING (customer_code) LEFT JOIN r USING (customer_code)
ORDER BY lifetime_value DESC, customer_code
