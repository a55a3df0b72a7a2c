, r AS (
    SELECT DISTINCT order_code, extracted_at, status FROM order_header
    WHERE status IN ('new', 'processing', 'shipped', 'delivered', 'cancelled')
), s AS (
    SELECT status, lead(status) OVER (PARTITION BY order_code ORDER BY extracted_at) AS nxt FROM r
)
SELECT status AS from_status, nxt AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM s WHERE nxt IS NOT NULL AND nxt <> status GROUP BY 1, 2
