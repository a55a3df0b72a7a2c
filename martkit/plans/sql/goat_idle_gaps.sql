, seq AS (
    SELECT goat_code, rental_code, return_date,
           lead(rental_code) OVER w AS next_rental_code, lead(rental_date) OVER w AS next_date
    FROM acc_rental WHERE status <> 'cancelled'
    WINDOW w AS (PARTITION BY goat_code ORDER BY rental_date, rental_code)
)
SELECT goat_code, rental_code, next_rental_code, CAST(next_date - return_date - 1 AS INTEGER) AS gap_days
FROM seq WHERE next_rental_code IS NOT NULL
