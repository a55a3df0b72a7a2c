SELECT f.rental_code, f.start_date_key, f.end_date_key, f.customer_code, f.goat_code,
       g.valid_from AS goat_valid_from, f.event_type, f.rental_days, f.rental_price, f.rental_status
FROM fact_rental_rows f JOIN goat_dim g ON g.goat_code = f.goat_code AND g.is_current
