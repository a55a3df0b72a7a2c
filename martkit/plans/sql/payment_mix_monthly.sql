, per AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month, o.payment_method, count(DISTINCT o.order_code) AS orders,
           sum(l.line_total) AS sales
    FROM acc_order o JOIN acc_line l USING (order_code) WHERE o.status <> 'cancelled' GROUP BY 1, 2
)
SELECT month, payment_method, CAST(orders AS BIGINT) AS orders, CAST(sales AS DECIMAL(22, 2)) AS sales,
       CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM per
