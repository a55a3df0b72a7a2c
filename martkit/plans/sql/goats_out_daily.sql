, held AS (
    SELECT r.goat_code, CAST(unnest(generate_series(r.rental_date, r.return_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM acc_rental r WHERE r.status <> 'cancelled'
), per_goat AS (SELECT goat_code, day, count(*) AS n FROM held GROUP BY ALL)
SELECT day, g.breed_code, count(*) AS goats_out, count(*) FILTER (n > 1) AS double_booked
FROM per_goat JOIN acc_goat g USING (goat_code) GROUP BY ALL
