SELECT customer_code, email, first_name, last_name,
       trim(split_part(address, ',', 2), ' ') AS city, registration_date
FROM acc_customer
