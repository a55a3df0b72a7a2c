, per AS (
    SELECT c.year, coalesce(sum(f.line_total) FILTER (WHERE c.is_weekend), 0) AS we,
           coalesce(sum(f.line_total) FILTER (WHERE NOT c.is_weekend), 0) AS wd
    FROM fact_sales_rows f JOIN calendar c USING (date_key) WHERE f.order_status <> 'cancelled' GROUP BY c.year
)
SELECT year, CAST(we AS DECIMAL(22, 2)) AS weekend_sales, CAST(wd AS DECIMAL(22, 2)) AS weekday_sales,
       CAST(we AS DOUBLE) / CAST(we + wd AS DOUBLE) AS weekend_share
FROM per
