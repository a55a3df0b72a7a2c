, c AS (SELECT customer_code, date_trunc('month', registration_date) AS cm FROM acc_customer),
sizes AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm),
act AS (
    SELECT DISTINCT o.customer_code, date_trunc('month', o.order_date) AS om
    FROM acc_order o WHERE o.status <> 'cancelled' AND o.order_code IN (SELECT order_code FROM acc_line)
), per AS (
    SELECT c.cm, CAST((year(a.om) - year(c.cm)) * 12 + month(a.om) - month(c.cm) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM act a JOIN c USING (customer_code) GROUP BY 1, 2
)
SELECT strftime(per.cm, '%Y-%m') AS cohort, months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_customers AS BIGINT) AS active_customers, CAST(active_customers AS DOUBLE) / cohort_size AS share
FROM per JOIN sizes USING (cm) WHERE months_since >= 0
