, u AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month,
           CASE WHEN l.goat_code IS NOT NULL THEN l.line_total END AS g,
           CASE WHEN l.goat_code IS NULL THEN l.line_total END AS p, NULL::DECIMAL(10, 2) AS r
    FROM acc_line l JOIN acc_order o USING (order_code) WHERE o.status <> 'cancelled'
    UNION ALL
    SELECT strftime(rental_date, '%Y-%m'), NULL, NULL, rental_price
    FROM acc_rental WHERE status <> 'cancelled'
)
SELECT month, CAST(coalesce(sum(g), 0) AS DECIMAL(22, 2)) AS goat_sales,
       CAST(coalesce(sum(p), 0) AS DECIMAL(22, 2)) AS product_sales,
       CAST(coalesce(sum(r), 0) AS DECIMAL(22, 2)) AS rental_revenue,
       CAST(coalesce(sum(g), 0) + coalesce(sum(p), 0) + coalesce(sum(r), 0) AS DECIMAL(24, 2)) AS total_revenue
FROM u GROUP BY month ORDER BY month
