, lt AS (SELECT order_code, sum(line_total) AS lines_total FROM acc_line GROUP BY order_code)
SELECT o.order_code, o.status, o.total_amount, CAST(lt.lines_total AS DECIMAL(22, 2)) AS lines_total,
       CAST(o.total_amount - lt.lines_total AS DECIMAL(23, 2)) AS difference
FROM acc_order o JOIN lt USING (order_code)
WHERE o.total_amount <> lt.lines_total
