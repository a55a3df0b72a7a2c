SELECT tbl, col, "key", CAST(count(*) AS BIGINT) AS "rows" FROM (
    SELECT 'product' AS tbl, 'unit_price' AS col, product_code AS "key" FROM product WHERE unit_price <= 0
    UNION ALL SELECT 'order_line', 'unit_price', order_line_code FROM order_line WHERE unit_price <= 0
    UNION ALL SELECT 'order_line', 'quantity', order_line_code FROM order_line WHERE quantity <= 0
    UNION ALL SELECT 'rental', 'rental_price', rental_code FROM rental WHERE rental_price <= 0
    UNION ALL SELECT 'order_header', 'total_amount', order_code FROM order_header WHERE total_amount < 0
) GROUP BY tbl, col, "key"
