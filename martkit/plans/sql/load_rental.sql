SELECT rental_code, customer_code, goat_code, rental_date, return_date, event_type, rental_price, status
FROM acc_rental
