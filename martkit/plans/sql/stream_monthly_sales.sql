SELECT strftime(o.order_date, '%Y-%m') AS month,
       CAST(coalesce(sum(CASE WHEN l.goat_code IS NOT NULL THEN l.line_total END), 0) AS DECIMAL(22, 2)) AS goat_sales,
       CAST(coalesce(sum(CASE WHEN l.goat_code IS NULL THEN l.line_total END), 0) AS DECIMAL(22, 2)) AS product_sales
FROM acc_line l JOIN acc_order o USING (order_code) WHERE o.status <> 'cancelled'
GROUP BY 1
