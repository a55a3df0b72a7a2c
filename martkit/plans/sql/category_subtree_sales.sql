, below(category_code, member) AS (
    SELECT * FROM (
        WITH RECURSIVE t(category_code, member) AS (
            SELECT category_code, category_code FROM acc_category
            UNION ALL
            SELECT t.category_code, c.category_code FROM acc_category c JOIN t ON c.parent_category_code = t.member
        ) SELECT * FROM t)
), sold AS (
    SELECT p.category_code AS member, l.order_code, l.line_total, l.quantity
    FROM acc_line l JOIN acc_order o USING (order_code) JOIN acc_product p USING (product_code)
    WHERE o.status <> 'cancelled'
)
SELECT b.category_code,
       CAST(coalesce(sum(s.line_total) FILTER (b.member = b.category_code), 0) AS DECIMAL(22, 2)) AS own_revenue,
       CAST(coalesce(sum(s.line_total), 0) AS DECIMAL(22, 2)) AS subtree_revenue,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS subtree_units, count(DISTINCT s.order_code) AS subtree_orders
FROM below b LEFT JOIN sold s USING (member) GROUP BY b.category_code
