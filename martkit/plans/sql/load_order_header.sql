SELECT order_code, customer_code, order_date, status, payment_method, total_amount FROM acc_order
