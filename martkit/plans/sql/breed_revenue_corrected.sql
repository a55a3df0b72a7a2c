, gb AS (SELECT DISTINCT goat_code, breed_code FROM goat_dim),
s AS (
    SELECT gb.breed_code, sum(f.quantity) AS q, sum(f.line_total) AS rev
    FROM fact_sales_rows f JOIN gb USING (goat_code)
    WHERE f.order_status <> 'cancelled' GROUP BY gb.breed_code
), r AS (
    SELECT gb.breed_code, count(*) AS n, sum(f.rental_price) AS rev
    FROM fact_rental_rows f JOIN gb USING (goat_code)
    WHERE f.rental_status <> 'cancelled' GROUP BY gb.breed_code
), br AS (
    SELECT DISTINCT breed_code FROM goat_dim WHERE is_current
)
SELECT b.breed_name, b.size_category, CAST(coalesce(s.q, 0) AS BIGINT) AS goats_sold,
       CAST(coalesce(s.rev, 0) AS DECIMAL(22, 2)) AS sales_revenue,
       CAST(coalesce(r.n, 0) AS BIGINT) AS rental_bookings,
       CAST(coalesce(r.rev, 0) AS DECIMAL(20, 2)) AS rental_revenue,
       CAST(coalesce(s.rev, 0) + coalesce(r.rev, 0) AS DECIMAL(23, 2)) AS total_revenue
FROM br JOIN acc_breed b USING (breed_code) LEFT JOIN s USING (breed_code) LEFT JOIN r USING (breed_code)
ORDER BY total_revenue DESC, breed_name
