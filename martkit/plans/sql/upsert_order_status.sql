, latest AS (
    SELECT order_code, status, payment_method, total_amount FROM o_valid
    QUALIFY row_number() OVER (PARTITION BY order_code ORDER BY extracted_at DESC) = 1
)
SELECT a.order_code, a.customer_code, a.order_date, l.status, l.payment_method, l.total_amount
FROM acc_order a JOIN latest l USING (order_code)
