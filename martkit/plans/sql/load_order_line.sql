SELECT order_line_code, order_code, goat_code, product_code, quantity, unit_price, line_total FROM acc_line
