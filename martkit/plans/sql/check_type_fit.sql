SELECT tbl, col, "key", CAST(max(len) AS INTEGER) AS max_length FROM (
    SELECT 'breed' AS tbl, 'breed_code' AS col, breed_code AS "key", length(breed_code) AS len FROM breed WHERE length(breed_code) > 20
    UNION ALL
    SELECT 'breed' AS tbl, 'breed_name' AS col, breed_code AS "key", length(breed_name) AS len FROM breed WHERE length(breed_name) > 100
    UNION ALL
    SELECT 'breed' AS tbl, 'size_category' AS col, breed_code AS "key", length(size_category) AS len FROM breed WHERE length(size_category) > 20
    UNION ALL
    SELECT 'breed' AS tbl, 'origin_country' AS col, breed_code AS "key", length(origin_country) AS len FROM breed WHERE length(origin_country) > 100
    UNION ALL
    SELECT 'product_category' AS tbl, 'category_code' AS col, category_code AS "key", length(category_code) AS len FROM product_category WHERE length(category_code) > 20
    UNION ALL
    SELECT 'product_category' AS tbl, 'category_name' AS col, category_code AS "key", length(category_name) AS len FROM product_category WHERE length(category_name) > 100
    UNION ALL
    SELECT 'product_category' AS tbl, 'parent_category_code' AS col, category_code AS "key", length(parent_category_code) AS len FROM product_category WHERE length(parent_category_code) > 20
    UNION ALL
    SELECT 'product' AS tbl, 'product_code' AS col, product_code AS "key", length(product_code) AS len FROM product WHERE length(product_code) > 20
    UNION ALL
    SELECT 'product' AS tbl, 'category_code' AS col, product_code AS "key", length(category_code) AS len FROM product WHERE length(category_code) > 20
    UNION ALL
    SELECT 'product' AS tbl, 'product_name' AS col, product_code AS "key", length(product_name) AS len FROM product WHERE length(product_name) > 150
    UNION ALL
    SELECT 'product' AS tbl, 'unit' AS col, product_code AS "key", length(unit) AS len FROM product WHERE length(unit) > 20
    UNION ALL
    SELECT 'shop_customer' AS tbl, 'customer_code' AS col, customer_code AS "key", length(customer_code) AS len FROM shop_customer WHERE length(customer_code) > 20
    UNION ALL
    SELECT 'shop_customer' AS tbl, 'email' AS col, customer_code AS "key", length(email) AS len FROM shop_customer WHERE length(email) > 150
    UNION ALL
    SELECT 'shop_customer' AS tbl, 'first_name' AS col, customer_code AS "key", length(first_name) AS len FROM shop_customer WHERE length(first_name) > 80
    UNION ALL
    SELECT 'shop_customer' AS tbl, 'last_name' AS col, customer_code AS "key", length(last_name) AS len FROM shop_customer WHERE length(last_name) > 80
    UNION ALL
    SELECT 'shop_customer' AS tbl, 'phone' AS col, customer_code AS "key", length(phone) AS len FROM shop_customer WHERE length(phone) > 30
    UNION ALL
    SELECT 'goat' AS tbl, 'goat_code' AS col, goat_code AS "key", length(goat_code) AS len FROM goat WHERE length(goat_code) > 20
    UNION ALL
    SELECT 'goat' AS tbl, 'breed_code' AS col, goat_code AS "key", length(breed_code) AS len FROM goat WHERE length(breed_code) > 20
    UNION ALL
    SELECT 'goat' AS tbl, 'name' AS col, goat_code AS "key", length(name) AS len FROM goat WHERE length(name) > 100
    UNION ALL
    SELECT 'goat' AS tbl, 'gender' AS col, goat_code AS "key", length(gender) AS len FROM goat WHERE length(gender) > 10
    UNION ALL
    SELECT 'goat' AS tbl, 'color' AS col, goat_code AS "key", length(color) AS len FROM goat WHERE length(color) > 50
    UNION ALL
    SELECT 'goat' AS tbl, 'health_status' AS col, goat_code AS "key", length(health_status) AS len FROM goat WHERE length(health_status) > 30
    UNION ALL
    SELECT 'order_header' AS tbl, 'order_code' AS col, order_code AS "key", length(order_code) AS len FROM order_header WHERE length(order_code) > 20
    UNION ALL
    SELECT 'order_header' AS tbl, 'customer_code' AS col, order_code AS "key", length(customer_code) AS len FROM order_header WHERE length(customer_code) > 20
    UNION ALL
    SELECT 'order_header' AS tbl, 'status' AS col, order_code AS "key", length(status) AS len FROM order_header WHERE length(status) > 30
    UNION ALL
    SELECT 'order_header' AS tbl, 'payment_method' AS col, order_code AS "key", length(payment_method) AS len FROM order_header WHERE length(payment_method) > 30
    UNION ALL
    SELECT 'order_line' AS tbl, 'order_line_code' AS col, order_line_code AS "key", length(order_line_code) AS len FROM order_line WHERE length(order_line_code) > 20
    UNION ALL
    SELECT 'order_line' AS tbl, 'order_code' AS col, order_line_code AS "key", length(order_code) AS len FROM order_line WHERE length(order_code) > 20
    UNION ALL
    SELECT 'order_line' AS tbl, 'goat_code' AS col, order_line_code AS "key", length(goat_code) AS len FROM order_line WHERE length(goat_code) > 20
    UNION ALL
    SELECT 'order_line' AS tbl, 'product_code' AS col, order_line_code AS "key", length(product_code) AS len FROM order_line WHERE length(product_code) > 20
    UNION ALL
    SELECT 'rental' AS tbl, 'rental_code' AS col, rental_code AS "key", length(rental_code) AS len FROM rental WHERE length(rental_code) > 20
    UNION ALL
    SELECT 'rental' AS tbl, 'customer_code' AS col, rental_code AS "key", length(customer_code) AS len FROM rental WHERE length(customer_code) > 20
    UNION ALL
    SELECT 'rental' AS tbl, 'goat_code' AS col, rental_code AS "key", length(goat_code) AS len FROM rental WHERE length(goat_code) > 20
    UNION ALL
    SELECT 'rental' AS tbl, 'event_type' AS col, rental_code AS "key", length(event_type) AS len FROM rental WHERE length(event_type) > 50
    UNION ALL
    SELECT 'rental' AS tbl, 'status' AS col, rental_code AS "key", length(status) AS len FROM rental WHERE length(status) > 20
) GROUP BY tbl, col, "key"
