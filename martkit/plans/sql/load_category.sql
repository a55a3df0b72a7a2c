SELECT category_code, category_name, parent_category_code FROM acc_category
