SELECT breed_code, breed_name, size_category, origin_country, description FROM acc_breed
