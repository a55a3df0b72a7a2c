, r AS (
    SELECT goat_code, count(*) AS n, sum(return_date - rental_date + 1) AS days,
           sum(rental_price) AS rev
    FROM acc_rental WHERE status <> 'cancelled' GROUP BY goat_code
)
SELECT g.goat_code, g.name, b.breed_name, CAST(coalesce(r.n, 0) AS BIGINT) AS times_rented,
       CAST(r.days AS BIGINT) AS total_days_rented, CAST(r.rev AS DECIMAL(20, 2)) AS total_rental_revenue,
       CAST(CAST((2 * CAST(r.rev * 100 AS HUGEINT) + r.n) // (2 * r.n) AS DECIMAL(20, 0)) / 100 AS DECIMAL(14, 2)) AS avg_rental_price
FROM acc_goat g JOIN acc_breed b USING (breed_code) LEFT JOIN r USING (goat_code)
ORDER BY times_rented DESC, total_rental_revenue DESC NULLS LAST, goat_code
