, h AS (SELECT * FROM order_header WHERE status IN ('new', 'processing', 'shipped', 'delivered', 'cancelled')),
latest AS (
    SELECT order_code, status, payment_method, total_amount FROM h
    QUALIFY row_number() OVER (PARTITION BY order_code ORDER BY extracted_at DESC) = 1
), span AS (
    SELECT order_code, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen,
           CAST(count(DISTINCT extracted_at) AS BIGINT) AS versions
    FROM h GROUP BY order_code
)
SELECT l.order_code, l.status, l.payment_method, l.total_amount, s.first_seen, s.last_seen, s.versions
FROM latest l JOIN span s USING (order_code)
