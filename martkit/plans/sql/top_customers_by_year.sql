, per AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS year, o.customer_code, sum(l.line_total) AS sales
    FROM acc_order o JOIN acc_line l USING (order_code) WHERE o.status <> 'cancelled' GROUP BY 1, 2
)
SELECT year, CAST(rn AS INTEGER) AS rank, customer_code, CAST(sales AS DECIMAL(22, 2)) AS sales FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY sales DESC, customer_code) AS rn FROM per
) WHERE rn <= 10
