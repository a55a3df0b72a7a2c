SELECT tbl, rule, "key", CAST(count(*) AS BIGINT) AS "rows" FROM (
    SELECT 'order_line' AS tbl, 'item_xor' AS rule, order_line_code AS "key" FROM order_line
    WHERE (coalesce(goat_code, '') <> '') = (coalesce(product_code, '') <> '')
    UNION ALL
    SELECT 'rental', 'dates_ordered', rental_code FROM rental WHERE return_date < rental_date
) GROUP BY tbl, rule, "key"
