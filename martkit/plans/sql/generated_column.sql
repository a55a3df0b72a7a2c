SELECT order_line_code, extracted_at, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(12, 2)) AS line_total
FROM (SELECT DISTINCT * FROM order_line)
