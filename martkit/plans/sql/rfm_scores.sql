, per AS (
    SELECT o.customer_code, CAST(DATE '2026-01-01' - max(o.order_date) AS INTEGER) AS recency_days,
           count(DISTINCT o.order_code) AS frequency, sum(l.line_total) AS monetary
    FROM acc_order o JOIN acc_line l USING (order_code) WHERE o.status <> 'cancelled'
    GROUP BY o.customer_code
), n AS (SELECT count(*) AS n FROM per)
SELECT p.customer_code, p.recency_days, CAST(p.frequency AS BIGINT) AS frequency,
       CAST(p.monetary AS DECIMAL(22, 2)) AS monetary,
       CAST(1 + (5 * (SELECT count(*) FROM per q WHERE q.recency_days > p.recency_days)) // n.n AS INTEGER) AS r_score,
       CAST(1 + (5 * (SELECT count(*) FROM per q WHERE q.frequency < p.frequency)) // n.n AS INTEGER) AS f_score,
       CAST(1 + (5 * (SELECT count(*) FROM per q WHERE q.monetary < p.monetary)) // n.n AS INTEGER) AS m_score
FROM per p, n
