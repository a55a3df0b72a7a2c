, b AS (
    SELECT DISTINCT l.order_code, l.product_code FROM acc_line l JOIN acc_order o USING (order_code)
    WHERE o.status <> 'cancelled' AND l.product_code IS NOT NULL
), nb AS (SELECT count(DISTINCT order_code) AS n FROM b),
item AS (SELECT product_code, count(*) AS c FROM b GROUP BY product_code),
pairs AS (
    SELECT x.product_code AS product_a, y.product_code AS product_b, count(*) AS orders
    FROM b x JOIN b y ON x.order_code = y.order_code AND x.product_code < y.product_code
    GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, CAST(p.orders AS BIGINT) AS orders,
       CAST(p.orders AS DOUBLE) / nb.n AS support, CAST(p.orders AS DOUBLE) / i.c AS confidence
FROM pairs p, nb, item i
WHERE i.product_code = p.product_a AND CAST(p.orders AS DOUBLE) / nb.n >= 0.002 AND p.orders >= 2
