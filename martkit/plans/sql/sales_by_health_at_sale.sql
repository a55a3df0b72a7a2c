, s AS (SELECT * FROM fact_sales_rows WHERE order_status <> 'cancelled' AND goat_code IS NOT NULL),
m AS (
    SELECT s.order_line_code, s.line_total, max(g.health_status) AS health_status
    FROM s LEFT JOIN goat_dim g ON g.goat_code = s.goat_code AND g.valid_from <= s.order_date
         AND (g.valid_to IS NULL OR s.order_date <= g.valid_to)
    GROUP BY s.order_line_code, s.line_total
)
SELECT coalesce(health_status, 'unknown') AS health_status, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(line_total) AS DECIMAL(22, 2)) AS revenue
FROM m GROUP BY 1
