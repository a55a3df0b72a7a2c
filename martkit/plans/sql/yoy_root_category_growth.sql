, tree AS (
    SELECT * FROM (
        WITH RECURSIVE t(category_code, root_code) AS (
            SELECT category_code, category_code FROM acc_category WHERE parent_category_code IS NULL
            UNION ALL
            SELECT c.category_code, t.root_code FROM acc_category c JOIN t ON c.parent_category_code = t.category_code
        ) SELECT * FROM t)
), per AS (
    SELECT t.root_code, CAST(year(o.order_date) AS INTEGER) AS year, sum(l.line_total) AS revenue
    FROM acc_line l JOIN acc_order o USING (order_code) JOIN acc_product p USING (product_code)
    JOIN tree t ON t.category_code = p.category_code
    WHERE o.status <> 'cancelled' GROUP BY 1, 2
)
SELECT a.root_code, a.year, CAST(a.revenue AS DECIMAL(22, 2)) AS revenue, CAST(b.revenue AS DECIMAL(22, 2)) AS prev_revenue,
       CAST(CASE WHEN b.revenue IS NULL THEN NULL
            ELSE sign(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) *
                 ((2 * abs(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) * 10000 + CAST(b.revenue * 100 AS HUGEINT))
                  // (2 * CAST(b.revenue * 100 AS HUGEINT))) END / 100 AS DECIMAL(38, 2)) AS growth_pct
FROM per a LEFT JOIN per b ON a.root_code = b.root_code AND b.year = a.year - 1
