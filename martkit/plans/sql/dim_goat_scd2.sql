SELECT goat_code, breed_code, name, birth_date, gender, color, health_status, available,
       valid_from, valid_to, is_current
FROM goat_dim
