SELECT goat_code, breed_code, name, birth_date, gender, color, health_status, available FROM acc_goat
