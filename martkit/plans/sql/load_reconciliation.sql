, sizes(tbl, total, apart, valid, keys, accepted) AS (
    SELECT 'breed', (SELECT count(*) FROM breed), (SELECT count(*) FROM (SELECT DISTINCT * FROM breed)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM b_valid)), (SELECT count(DISTINCT breed_code) FROM b_valid), (SELECT count(*) FROM acc_breed)
    UNION ALL
    SELECT 'product_category', (SELECT count(*) FROM product_category), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM c_valid)), (SELECT count(DISTINCT category_code) FROM c_valid), (SELECT count(*) FROM acc_category)
    UNION ALL
    SELECT 'product', (SELECT count(*) FROM product), (SELECT count(*) FROM (SELECT DISTINCT * FROM product)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM p_valid)), (SELECT count(DISTINCT product_code) FROM p_valid), (SELECT count(*) FROM acc_product)
    UNION ALL
    SELECT 'customer', (SELECT count(*) FROM shop_customer), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customer)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM cu_valid)), (SELECT count(DISTINCT customer_code) FROM cu_valid), (SELECT count(*) FROM acc_customer)
    UNION ALL
    SELECT 'goat', (SELECT count(*) FROM goat), (SELECT count(*) FROM (SELECT DISTINCT * FROM goat)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM g_valid)), (SELECT count(DISTINCT goat_code) FROM g_valid), (SELECT count(*) FROM acc_goat)
    UNION ALL
    SELECT 'order_header', (SELECT count(*) FROM order_header), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_header)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM o_valid)), (SELECT count(DISTINCT order_code) FROM o_valid), (SELECT count(*) FROM acc_order)
    UNION ALL
    SELECT 'order_line', (SELECT count(*) FROM order_line), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM l_valid)), (SELECT count(DISTINCT order_line_code) FROM l_valid), (SELECT count(*) FROM acc_line)
    UNION ALL
    SELECT 'rental', (SELECT count(*) FROM rental), (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM r_valid)), (SELECT count(DISTINCT rental_code) FROM r_valid), (SELECT count(*) FROM acc_rental)
)
SELECT * FROM (
    SELECT tbl, 'repeated' AS outcome, total - apart AS "rows" FROM sizes
    UNION ALL SELECT tbl, 'invalid', apart - valid FROM sizes
    UNION ALL SELECT tbl, 'superseded', valid - keys FROM sizes
    UNION ALL SELECT tbl, 'rejected', keys - accepted FROM sizes
    UNION ALL SELECT tbl, 'accepted', accepted FROM sizes
) WHERE "rows" > 0
