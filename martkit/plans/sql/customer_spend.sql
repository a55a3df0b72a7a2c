, s AS (
    SELECT o.customer_code, sum(l.line_total) AS sales_total, count(DISTINCT o.order_code) AS orders
    FROM acc_line l JOIN acc_order o USING (order_code)
    WHERE o.status <> 'cancelled' GROUP BY o.customer_code
), r AS (
    SELECT customer_code, sum(rental_price) AS rentals_total, count(*) AS rentals
    FROM acc_rental WHERE status <> 'cancelled' GROUP BY customer_code
)
SELECT c.customer_code, c.first_name || ' ' || c.last_name AS customer_name, c.email,
       CAST(coalesce(s.sales_total, 0) AS DECIMAL(22, 2)) AS sales_total,
       CAST(coalesce(r.rentals_total, 0) AS DECIMAL(20, 2)) AS rentals_total,
       CAST(coalesce(s.sales_total, 0) + coalesce(r.rentals_total, 0) AS DECIMAL(23, 2)) AS grand_total,
       CAST(coalesce(s.orders, 0) AS BIGINT) AS orders, CAST(coalesce(r.rentals, 0) AS BIGINT) AS rentals
FROM acc_customer c LEFT JOIN s USING (customer_code) LEFT JOIN r USING (customer_code)
ORDER BY grand_total DESC, customer_code
