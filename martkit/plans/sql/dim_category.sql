SELECT c.category_code, c.category_name, c.parent_category_code, p.category_name AS parent_category_name
FROM acc_category c LEFT JOIN acc_category p ON c.parent_category_code = p.category_code
