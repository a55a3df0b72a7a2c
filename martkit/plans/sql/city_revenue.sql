, s AS (SELECT customer_code, sum(line_total) AS v FROM fact_sales_rows WHERE order_status <> 'cancelled' GROUP BY 1),
r AS (SELECT customer_code, sum(rental_price) AS v FROM fact_rental_rows WHERE rental_status <> 'cancelled' GROUP BY 1),
a AS (
    SELECT coalesce(s.customer_code, r.customer_code) AS customer_code, s.v AS sv, r.v AS rv
    FROM s FULL OUTER JOIN r USING (customer_code)
)
SELECT trim(split_part(c.address, ',', 2), ' ') AS city, CAST(count(*) AS BIGINT) AS customers,
       CAST(coalesce(sum(sv), 0) AS DECIMAL(22, 2)) AS sales, CAST(coalesce(sum(rv), 0) AS DECIMAL(20, 2)) AS rentals,
       CAST(coalesce(sum(sv), 0) + coalesce(sum(rv), 0) AS DECIMAL(23, 2)) AS total
FROM a JOIN acc_customer c USING (customer_code) GROUP BY 1
