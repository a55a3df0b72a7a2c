SELECT DISTINCT * FROM order_line
QUALIFY row_number() OVER (PARTITION BY order_line_code ORDER BY extracted_at) = 1
