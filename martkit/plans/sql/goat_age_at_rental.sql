SELECT r.event_type,
       CAST(CASE WHEN g.birth_date > r.rental_date THEN NULL
            ELSE year(r.rental_date) - year(g.birth_date)
                 - CASE WHEN month(r.rental_date) < month(g.birth_date)
                          OR (month(r.rental_date) = month(g.birth_date) AND day(r.rental_date) < day(g.birth_date))
                        THEN 1 ELSE 0 END END AS INTEGER) AS age_years,
       CAST(count(*) AS BIGINT) AS bookings, CAST(sum(r.rental_price) AS DECIMAL(20, 2)) AS revenue
FROM acc_rental r JOIN acc_goat g USING (goat_code)
WHERE r.status <> 'cancelled'
GROUP BY 1, 2
