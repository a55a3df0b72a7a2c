, u AS (
    SELECT 'order_header' AS tbl, order_date AS d, CAST(extracted_at AS DATE) - order_date AS lag FROM order_header
    WHERE order_date IS NOT NULL
    UNION ALL
    SELECT 'rental', rental_date, CAST(extracted_at AS DATE) - rental_date FROM rental WHERE rental_date IS NOT NULL
)
SELECT tbl, strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE lag > 2) AS BIGINT) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM u GROUP BY 1, 2
