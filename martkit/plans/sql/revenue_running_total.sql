, d AS (
    SELECT o.order_date AS sale_date, sum(l.line_total) AS daily_sales
    FROM acc_order o JOIN acc_line l USING (order_code) WHERE o.status <> 'cancelled' GROUP BY 1
)
SELECT sale_date, CAST(daily_sales AS DECIMAL(22, 2)) AS daily_sales,
       CAST(sum(daily_sales) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(32, 2)) AS running_total,
       CAST(sum(daily_sales) OVER (ORDER BY sale_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(32, 2)) AS trailing_28d
FROM d
