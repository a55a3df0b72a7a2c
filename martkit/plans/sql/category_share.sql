, a AS (
    SELECT c.year, c.quarter, pc.category_name AS top_category, cat.category_name AS sub_category,
           sum(f.line_total) AS revenue
    FROM fact_sales_rows f JOIN calendar c USING (date_key)
    JOIN acc_product p ON p.product_code = f.product_code
    JOIN acc_category cat ON cat.category_code = p.category_code
    LEFT JOIN acc_category pc ON pc.category_code = cat.parent_category_code
    WHERE f.order_status <> 'cancelled'
    GROUP BY 1, 2, 3, 4
)
SELECT year, quarter, top_category, sub_category, CAST(revenue AS DECIMAL(22, 2)) AS revenue,
       CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) * 10000 + q) // (2 * q) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS pct_of_quarter_revenue
FROM (SELECT *, CAST(sum(revenue) OVER (PARTITION BY year, quarter) * 100 AS HUGEINT) AS q FROM a)
ORDER BY year, quarter, revenue DESC, sub_category
