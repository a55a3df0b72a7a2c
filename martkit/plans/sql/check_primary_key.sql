SELECT tbl, "key", CAST(sum(n) AS BIGINT) AS "rows", CAST(count(*) AS BIGINT) AS distinct_rows FROM (
    SELECT 'breed' AS tbl, breed_code AS "key", count(*) AS n FROM breed GROUP BY breed_code, breed_name, size_category, origin_country, description
    UNION ALL SELECT 'product_category', category_code, count(*) FROM product_category GROUP BY category_code, category_name, parent_category_code
    UNION ALL SELECT 'product', product_code, count(*) FROM product GROUP BY product_code, category_code, product_name, description, unit_price, unit, extracted_at
    UNION ALL SELECT 'shop_customer', customer_code, count(*) FROM shop_customer GROUP BY customer_code, email, first_name, last_name, phone, address, registration_date, extracted_at
    UNION ALL SELECT 'goat', goat_code || '@' || strftime(snapshot_date, '%Y-%m-%d'), count(*) FROM goat GROUP BY goat_code, breed_code, name, birth_date, gender, color, health_status, available, snapshot_date
    UNION ALL SELECT 'order_header', order_code, count(*) FROM order_header GROUP BY order_code, customer_code, order_date, status, payment_method, total_amount, extracted_at
    UNION ALL SELECT 'order_line', order_line_code, count(*) FROM order_line GROUP BY order_line_code, order_code, goat_code, product_code, quantity, unit_price, extracted_at
    UNION ALL SELECT 'rental', rental_code, count(*) FROM rental GROUP BY rental_code, customer_code, goat_code, rental_date, return_date, event_type, rental_price, status, extracted_at
) GROUP BY tbl, "key" HAVING sum(n) > 1
