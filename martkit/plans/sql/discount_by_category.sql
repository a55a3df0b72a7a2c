, tree AS (
    SELECT * FROM (
        WITH RECURSIVE t(category_code, root_code) AS (
            SELECT category_code, category_code FROM acc_category WHERE parent_category_code IS NULL
            UNION ALL
            SELECT c.category_code, t.root_code FROM acc_category c JOIN t ON c.parent_category_code = t.category_code
        ) SELECT * FROM t)
), sold AS (
    SELECT l.product_code, l.order_line_code, l.quantity, l.line_total, o.order_date
    FROM acc_line l JOIN acc_order o USING (order_code) WHERE o.status <> 'cancelled' AND l.product_code IS NOT NULL
), earliest AS (SELECT product_code, arg_min(unit_price, extracted_at) AS price FROM p_valid GROUP BY ALL),
latest AS (
    SELECT s.order_line_code, arg_max(p.unit_price, p.extracted_at) AS price
    FROM sold s JOIN p_valid p ON p.product_code = s.product_code AND CAST(p.extracted_at AS DATE) <= s.order_date GROUP BY ALL
), per AS (
    SELECT t.root_code, CAST(year(s.order_date) AS INTEGER) AS year, count(*) AS lines,
           sum(s.quantity * coalesce(n.price, e.price)) AS list_value, sum(s.line_total) AS sold_value
    FROM sold s JOIN earliest e USING (product_code) LEFT JOIN latest n USING (order_line_code)
    JOIN acc_product p USING (product_code) JOIN tree t ON t.category_code = p.category_code GROUP BY 1, 2
), cents AS (
    SELECT *, CAST((list_value - sold_value) * 100 AS HUGEINT) AS part, CAST(list_value * 100 AS HUGEINT) AS whole FROM per
)
SELECT root_code, year, lines, CAST(list_value AS DECIMAL(22, 2)) AS list_value, CAST(sold_value AS DECIMAL(22, 2)) AS sold_value,
       CAST(sign(part) * ((2 * abs(part) * 10000 + whole) // (2 * whole)) / 100 AS DECIMAL(38, 2)) AS discount_pct
FROM cents
