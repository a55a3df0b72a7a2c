, live AS (
    SELECT c.year, c.quarter, f.line_type, f.quantity, f.line_total
    FROM fact_sales_rows f JOIN calendar c USING (date_key) WHERE f.order_status <> 'cancelled'
), g AS (
    SELECT year, quarter, line_type, count(*) AS transactions, sum(quantity) AS units_sold,
           sum(line_total) AS revenue
    FROM live GROUP BY ROLLUP (year, quarter, line_type)
)
SELECT CAST(year AS SMALLINT) AS year, CAST(quarter AS SMALLINT) AS quarter, line_type,
       CAST(transactions AS BIGINT) AS transactions, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(revenue AS DECIMAL(22, 2)) AS revenue,
       CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + transactions) // (2 * transactions) AS DECIMAL(20, 0)) / 100 AS DECIMAL(16, 2)) AS avg_transaction
FROM g ORDER BY year NULLS LAST, quarter NULLS LAST, line_type NULLS LAST
