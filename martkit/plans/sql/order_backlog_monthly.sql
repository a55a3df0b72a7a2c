, known AS (
    SELECT DISTINCT order_code, status, extracted_at FROM order_header
    WHERE order_code IS NOT NULL AND status IN ('new', 'processing', 'shipped', 'delivered', 'cancelled')
), ends AS (
    SELECT last_day(CAST(d AS DATE)) AS month_end FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
), at_end AS (
    SELECT month_end, order_code, arg_max(status, extracted_at) AS status, min(CAST(extracted_at AS DATE)) AS placed
    FROM known JOIN ends ON CAST(extracted_at AS DATE) <= month_end GROUP BY ALL
)
SELECT month_end, status, count(*) AS orders, avg(month_end - placed) AS avg_age_days
FROM at_end WHERE status IN ('new', 'processing', 'shipped') GROUP BY ALL
