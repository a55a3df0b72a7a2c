SELECT f.order_line_code, f.order_code, f.date_key, f.customer_code, f.product_code, f.goat_code,
       g.valid_from AS goat_valid_from, f.line_type, f.quantity, f.unit_price, f.line_total,
       f.payment_method, f.order_status
FROM fact_sales_rows f LEFT JOIN goat_dim g ON g.goat_code = f.goat_code AND g.is_current
