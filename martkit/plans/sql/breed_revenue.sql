, cur AS (SELECT goat_code, breed_code FROM goat_dim WHERE is_current),
raw_join AS (
    SELECT b.breed_code, s.order_code, s.line_total, r.rental_code, r.rental_price
    FROM cur g JOIN acc_breed b USING (breed_code)
    LEFT JOIN fact_sales_rows s ON s.goat_code = g.goat_code
    LEFT JOIN (SELECT * FROM fact_rental_rows WHERE rental_status <> 'cancelled') r ON r.goat_code = g.goat_code
)
SELECT b.breed_name, b.size_category,
       CAST(count(DISTINCT j.order_code) AS BIGINT) AS goats_sold,
       CAST(coalesce(sum(j.line_total), 0) AS DECIMAL(38, 2)) AS sales_revenue,
       CAST(count(DISTINCT j.rental_code) AS BIGINT) AS rental_bookings,
       CAST(coalesce(sum(j.rental_price), 0) AS DECIMAL(38, 2)) AS rental_revenue,
       CAST(coalesce(sum(j.line_total), 0) + coalesce(sum(j.rental_price), 0) AS DECIMAL(38, 2)) AS total_revenue
FROM raw_join j JOIN acc_breed b USING (breed_code)
GROUP BY b.breed_name, b.size_category
ORDER BY total_revenue DESC, breed_name
