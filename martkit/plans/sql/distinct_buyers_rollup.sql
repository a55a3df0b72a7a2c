, live AS (
    SELECT c.year, c.quarter, f.line_type, f.customer_code, f.order_code
    FROM fact_sales_rows f JOIN calendar c USING (date_key) WHERE f.order_status <> 'cancelled'
)
SELECT CAST(year AS SMALLINT) AS year, CAST(quarter AS SMALLINT) AS quarter, line_type,
       count(DISTINCT customer_code) AS customers, count(DISTINCT order_code) AS orders
FROM live GROUP BY ROLLUP (year, quarter, line_type)
ORDER BY year NULLS LAST, quarter NULLS LAST, line_type NULLS LAST
