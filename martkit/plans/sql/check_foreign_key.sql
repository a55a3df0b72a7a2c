SELECT tbl, col, value, CAST(count(*) AS BIGINT) AS "rows" FROM (
    SELECT 'goat' AS tbl, 'breed_code' AS col, breed_code AS value FROM goat
    WHERE breed_code NOT IN (SELECT breed_code FROM breed WHERE breed_code IS NOT NULL)
    UNION ALL SELECT 'product', 'category_code', category_code FROM product
    WHERE category_code NOT IN (SELECT category_code FROM product_category WHERE category_code IS NOT NULL)
    UNION ALL SELECT 'product_category', 'parent_category_code', parent_category_code FROM product_category
    WHERE parent_category_code NOT IN (SELECT category_code FROM product_category WHERE category_code IS NOT NULL)
    UNION ALL SELECT 'order_header', 'customer_code', customer_code FROM order_header
    WHERE customer_code NOT IN (SELECT customer_code FROM shop_customer WHERE customer_code IS NOT NULL)
    UNION ALL SELECT 'rental', 'customer_code', customer_code FROM rental
    WHERE customer_code NOT IN (SELECT customer_code FROM shop_customer WHERE customer_code IS NOT NULL)
    UNION ALL SELECT 'order_line', 'order_code', order_code FROM order_line
    WHERE order_code NOT IN (SELECT order_code FROM order_header WHERE order_code IS NOT NULL)
    UNION ALL SELECT 'order_line', 'goat_code', goat_code FROM order_line
    WHERE goat_code NOT IN (SELECT goat_code FROM goat WHERE goat_code IS NOT NULL)
    UNION ALL SELECT 'rental', 'goat_code', goat_code FROM rental
    WHERE goat_code NOT IN (SELECT goat_code FROM goat WHERE goat_code IS NOT NULL)
    UNION ALL SELECT 'order_line', 'product_code', product_code FROM order_line
    WHERE product_code NOT IN (SELECT product_code FROM product WHERE product_code IS NOT NULL)
) WHERE value IS NOT NULL AND value <> '' GROUP BY tbl, col, value
