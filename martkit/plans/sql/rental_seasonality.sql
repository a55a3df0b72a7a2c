SELECT c.year, c.month_name, c.month_num, f.event_type, CAST(count(*) AS BIGINT) AS bookings,
       CAST(sum(f.rental_days) AS BIGINT) AS total_days, CAST(sum(f.rental_price) AS DECIMAL(20, 2)) AS revenue,
       CAST(CAST((2 * CAST(sum(f.rental_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20, 0)) / 100 AS DECIMAL(14, 2)) AS avg_price_per_booking
FROM fact_rental_rows f JOIN calendar c ON c.date_key = f.start_date_key
WHERE f.rental_status <> 'cancelled'
GROUP BY c.year, c.month_name, c.month_num, f.event_type
ORDER BY c.year, c.month_num, revenue DESC, f.event_type
