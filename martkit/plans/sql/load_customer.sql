SELECT customer_code, email, first_name, last_name, phone, address, registration_date FROM acc_customer
