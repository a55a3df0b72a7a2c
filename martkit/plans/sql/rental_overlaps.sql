, live AS (SELECT * FROM acc_rental WHERE status <> 'cancelled')
SELECT a.goat_code, a.rental_code AS rental_code_a, b.rental_code AS rental_code_b,
       CAST(least(a.return_date, b.return_date) - greatest(a.rental_date, b.rental_date) + 1 AS INTEGER) AS overlap_days
FROM live a JOIN live b ON a.goat_code = b.goat_code AND a.rental_code < b.rental_code
 AND a.rental_date <= b.return_date AND b.rental_date <= a.return_date
