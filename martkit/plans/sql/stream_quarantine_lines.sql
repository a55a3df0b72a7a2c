SELECT DISTINCT order_line_code, extracted_at,
       CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
            WHEN unit_price <= 0 THEN 'price'
            WHEN (coalesce(goat_code, '') <> '') = (coalesce(product_code, '') <> '') THEN 'item' END AS reason
FROM order_line
WHERE quantity IS NULL OR quantity <= 0 OR unit_price <= 0
   OR (coalesce(goat_code, '') <> '') = (coalesce(product_code, '') <> '')
