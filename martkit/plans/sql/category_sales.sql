SELECT coalesce(p.category_name, c.category_name) AS top_category, c.category_name AS sub_category,
       CAST(count(DISTINCT l.product_code) AS BIGINT) AS distinct_products,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold, CAST(sum(l.line_total) AS DECIMAL(22, 2)) AS revenue
FROM acc_line l JOIN acc_order o USING (order_code)
JOIN acc_product pr ON pr.product_code = l.product_code
JOIN acc_category c ON c.category_code = pr.category_code
LEFT JOIN acc_category p ON p.category_code = c.parent_category_code
WHERE o.status <> 'cancelled'
GROUP BY 1, 2 ORDER BY revenue DESC, top_category, sub_category
