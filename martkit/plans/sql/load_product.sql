SELECT product_code, category_code, product_name, description, unit_price, unit FROM acc_product
