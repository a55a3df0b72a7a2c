SELECT tbl, col, "key", CAST(count(*) AS BIGINT) AS "rows" FROM (
    SELECT 'breed' AS tbl, c.col, b.breed_code AS "key" FROM breed b,
      (VALUES ('breed_code'), ('breed_name'), ('size_category')) c(col)
    WHERE CASE c.col WHEN 'breed_code' THEN b.breed_code IS NULL WHEN 'breed_name' THEN b.breed_name IS NULL
                     ELSE b.size_category IS NULL END
    UNION ALL
    SELECT 'product_category', c.col, p.category_code FROM product_category p,
      (VALUES ('category_code'), ('category_name')) c(col)
    WHERE CASE c.col WHEN 'category_code' THEN p.category_code IS NULL ELSE p.category_name IS NULL END
    UNION ALL
    SELECT 'product', c.col, p.product_code FROM product p,
      (VALUES ('product_code'), ('category_code'), ('product_name'), ('unit_price'), ('unit')) c(col)
    WHERE CASE c.col WHEN 'product_code' THEN p.product_code IS NULL WHEN 'category_code' THEN p.category_code IS NULL
                     WHEN 'product_name' THEN p.product_name IS NULL WHEN 'unit_price' THEN p.unit_price IS NULL
                     ELSE p.unit IS NULL END
    UNION ALL
    SELECT 'shop_customer', c.col, s.customer_code FROM shop_customer s,
      (VALUES ('customer_code'), ('email'), ('first_name'), ('last_name'), ('registration_date')) c(col)
    WHERE CASE c.col WHEN 'customer_code' THEN s.customer_code IS NULL WHEN 'email' THEN s.email IS NULL
                     WHEN 'first_name' THEN s.first_name IS NULL WHEN 'last_name' THEN s.last_name IS NULL
                     ELSE s.registration_date IS NULL END
    UNION ALL
    SELECT 'goat', c.col, g.goat_code FROM goat g,
      (VALUES ('goat_code'), ('breed_code'), ('name'), ('birth_date'), ('gender'), ('health_status'), ('available')) c(col)
    WHERE CASE c.col WHEN 'goat_code' THEN g.goat_code IS NULL WHEN 'breed_code' THEN g.breed_code IS NULL
                     WHEN 'name' THEN g.name IS NULL WHEN 'birth_date' THEN g.birth_date IS NULL
                     WHEN 'gender' THEN g.gender IS NULL WHEN 'health_status' THEN g.health_status IS NULL
                     ELSE g.available IS NULL END
    UNION ALL
    SELECT 'order_header', c.col, o.order_code FROM order_header o,
      (VALUES ('order_code'), ('customer_code'), ('order_date'), ('status'), ('payment_method'), ('total_amount')) c(col)
    WHERE CASE c.col WHEN 'order_code' THEN o.order_code IS NULL WHEN 'customer_code' THEN o.customer_code IS NULL
                     WHEN 'order_date' THEN o.order_date IS NULL WHEN 'status' THEN o.status IS NULL
                     WHEN 'payment_method' THEN o.payment_method IS NULL ELSE o.total_amount IS NULL END
    UNION ALL
    SELECT 'order_line', c.col, l.order_line_code FROM order_line l,
      (VALUES ('order_line_code'), ('order_code'), ('quantity'), ('unit_price')) c(col)
    WHERE CASE c.col WHEN 'order_line_code' THEN l.order_line_code IS NULL WHEN 'order_code' THEN l.order_code IS NULL
                     WHEN 'quantity' THEN l.quantity IS NULL ELSE l.unit_price IS NULL END
    UNION ALL
    SELECT 'rental', c.col, r.rental_code FROM rental r,
      (VALUES ('rental_code'), ('customer_code'), ('goat_code'), ('rental_date'), ('return_date'), ('event_type'),
              ('rental_price'), ('status'), ('extracted_at')) c(col)
    WHERE CASE c.col WHEN 'rental_code' THEN r.rental_code IS NULL WHEN 'customer_code' THEN r.customer_code IS NULL
                     WHEN 'goat_code' THEN r.goat_code IS NULL WHEN 'rental_date' THEN r.rental_date IS NULL
                     WHEN 'return_date' THEN r.return_date IS NULL WHEN 'event_type' THEN r.event_type IS NULL
                     WHEN 'rental_price' THEN r.rental_price IS NULL WHEN 'status' THEN r.status IS NULL
                     ELSE r.extracted_at IS NULL END
) GROUP BY tbl, col, "key"
