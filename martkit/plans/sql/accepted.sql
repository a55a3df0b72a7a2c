-- Accepted operational rows, stated in plain SQL over the raw extracts.
-- A query's SQL is placed after these definitions (see martkit.plans.oracle).
b_clean AS (
    SELECT breed_code, breed_name, size_category,
           nullif(origin_country, '') AS origin_country, nullif(description, '') AS description
    FROM breed
),
b_valid AS (
    SELECT * FROM b_clean
    WHERE breed_code IS NOT NULL AND breed_name IS NOT NULL AND size_category IS NOT NULL
      AND length(breed_code) <= 20 AND length(breed_name) <= 100
      AND size_category IN ('mini', 'dwarf', 'standard')
),
acc_breed AS (
    SELECT * FROM b_valid
    QUALIFY row_number() OVER (PARTITION BY breed_name ORDER BY breed_code) = 1
),
c_valid AS (
    SELECT category_code, category_name, nullif(parent_category_code, '') AS parent_category_code
    FROM product_category
    WHERE category_code IS NOT NULL AND category_name IS NOT NULL
      AND length(category_code) <= 20 AND length(category_name) <= 100
),
c_win AS (
    SELECT * FROM c_valid
    QUALIFY row_number() OVER (PARTITION BY category_code
        ORDER BY parent_category_code IS NOT NULL, category_name, parent_category_code) = 1
),
acc_category AS (
    SELECT * FROM c_win WHERE parent_category_code IS NULL
    UNION
    SELECT c.* FROM c_win c JOIN acc_category a ON c.parent_category_code = a.category_code
),
p_valid AS (
    SELECT product_code, category_code, product_name, nullif(description, '') AS description,
           unit_price, unit, extracted_at
    FROM product
    WHERE product_code IS NOT NULL AND category_code IS NOT NULL AND product_name IS NOT NULL
      AND unit_price IS NOT NULL AND unit IS NOT NULL
      AND length(product_code) <= 20 AND length(product_name) <= 150 AND length(unit) <= 20
      AND unit_price > 0
),
acc_product AS (
    SELECT product_code, category_code, product_name, description, unit_price, unit
    FROM (SELECT * FROM p_valid
          QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY extracted_at) = 1)
    WHERE category_code IN (SELECT category_code FROM acc_category)
),
cu_valid AS (
    SELECT customer_code, email, first_name, last_name, nullif(phone, '') AS phone,
           nullif(address, '') AS address, registration_date, extracted_at
    FROM shop_customer
    WHERE customer_code IS NOT NULL AND email IS NOT NULL AND first_name IS NOT NULL
      AND last_name IS NOT NULL AND registration_date IS NOT NULL
      AND length(customer_code) <= 20 AND length(email) <= 150 AND length(first_name) <= 80
      AND length(last_name) <= 80 AND coalesce(length(nullif(phone, '')), 0) <= 30
),
cu_win AS (
    SELECT * FROM cu_valid
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY extracted_at) = 1
),
acc_customer AS (
    SELECT customer_code, email, first_name, last_name, phone, address, registration_date
    FROM cu_win
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY extracted_at, customer_code) = 1
),
g_valid AS (
    SELECT goat_code, breed_code, name, birth_date, gender, nullif(color, '') AS color,
           health_status, available, snapshot_date
    FROM goat
    WHERE goat_code IS NOT NULL AND breed_code IS NOT NULL AND name IS NOT NULL
      AND birth_date IS NOT NULL AND gender IS NOT NULL AND health_status IS NOT NULL
      AND available IS NOT NULL AND length(goat_code) <= 20 AND length(name) <= 100
      AND gender IN ('male', 'female') AND health_status IN ('healthy', 'vaccinated', 'quarantine')
),
acc_goat AS (
    SELECT goat_code, breed_code, name, birth_date, gender, color, health_status, available
    FROM (SELECT * FROM g_valid
          QUALIFY row_number() OVER (PARTITION BY goat_code ORDER BY snapshot_date) = 1)
    WHERE breed_code IN (SELECT breed_code FROM acc_breed)
),
o_valid AS (
    SELECT * FROM order_header
    WHERE order_code IS NOT NULL AND customer_code IS NOT NULL AND order_date IS NOT NULL
      AND payment_method IS NOT NULL AND total_amount IS NOT NULL AND length(order_code) <= 20
      AND status IN ('new', 'processing', 'shipped', 'delivered', 'cancelled')
      AND payment_method IN ('card', 'cash', 'transfer') AND total_amount >= 0
),
acc_order AS (
    SELECT order_code, customer_code, order_date, status, payment_method, total_amount
    FROM (SELECT * FROM o_valid
          QUALIFY row_number() OVER (PARTITION BY order_code ORDER BY extracted_at) = 1)
    WHERE customer_code IN (SELECT customer_code FROM acc_customer)
),
l_valid AS (
    SELECT order_line_code, order_code, nullif(goat_code, '') AS goat_code,
           nullif(product_code, '') AS product_code, quantity, unit_price, extracted_at
    FROM order_line
    WHERE order_line_code IS NOT NULL AND order_code IS NOT NULL AND quantity IS NOT NULL
      AND unit_price IS NOT NULL AND length(order_line_code) <= 20
      AND ((nullif(goat_code, '') IS NULL) <> (nullif(product_code, '') IS NULL))
      AND quantity > 0 AND unit_price > 0
),
acc_line AS (
    SELECT order_line_code, order_code, goat_code, product_code, quantity, unit_price,
           CAST(quantity * unit_price AS DECIMAL(12, 2)) AS line_total
    FROM (SELECT * FROM l_valid
          QUALIFY row_number() OVER (PARTITION BY order_line_code ORDER BY extracted_at) = 1)
    WHERE order_code IN (SELECT order_code FROM acc_order)
      AND (goat_code IS NULL OR goat_code IN (SELECT goat_code FROM acc_goat))
      AND (product_code IS NULL OR product_code IN (SELECT product_code FROM acc_product))
),
r_valid AS (
    SELECT * FROM rental
    WHERE rental_code IS NOT NULL AND customer_code IS NOT NULL AND goat_code IS NOT NULL
      AND rental_date IS NOT NULL AND return_date IS NOT NULL AND event_type IS NOT NULL
      AND rental_price IS NOT NULL AND status IS NOT NULL AND extracted_at IS NOT NULL
      AND length(rental_code) <= 20
      AND event_type IN ('photoshoot', 'birthday', 'petting_zoo', 'corporate', 'other')
      AND status IN ('booked', 'active', 'completed', 'cancelled')
      AND rental_price > 0 AND return_date >= rental_date
),
acc_rental AS (
    SELECT rental_code, customer_code, goat_code, rental_date, return_date, event_type,
           rental_price, status
    FROM (SELECT * FROM r_valid
          QUALIFY row_number() OVER (PARTITION BY rental_code ORDER BY extracted_at) = 1)
    WHERE customer_code IN (SELECT customer_code FROM acc_customer)
      AND goat_code IN (SELECT goat_code FROM acc_goat)
),
calendar AS (
    SELECT d::DATE AS full_date,
           CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           CAST(year(d) AS SMALLINT) AS year,
           CAST(quarter(d) AS SMALLINT) AS quarter,
           CAST(month(d) AS SMALLINT) AS month_num,
           rpad(strftime(d, '%B'), 9, ' ') AS month_name,
           isodow(d) >= 6 AS is_weekend
    FROM range(DATE '2021-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
),
g_hist_rows AS (
    SELECT s.* FROM (SELECT DISTINCT * FROM g_valid) s
    WHERE s.breed_code IN (SELECT breed_code FROM acc_breed)
),
g_starts AS (
    SELECT *, lag(health_status) OVER w AS prev_h, lag(available) OVER w AS prev_a,
           row_number() OVER w AS rn
    FROM g_hist_rows
    WINDOW w AS (PARTITION BY goat_code ORDER BY snapshot_date)
),
goat_versions AS (
    SELECT goat_code, breed_code, name, birth_date, gender, color, health_status, available,
           snapshot_date AS valid_from,
           lead(snapshot_date) OVER (PARTITION BY goat_code ORDER BY snapshot_date) - INTERVAL 1 DAY AS valid_to_ts
    FROM g_starts
    WHERE rn = 1 OR prev_h IS DISTINCT FROM health_status OR prev_a IS DISTINCT FROM available
),
goat_dim AS (
    SELECT goat_code, breed_code, name, birth_date, gender, color, health_status, available,
           valid_from, CAST(valid_to_ts AS DATE) AS valid_to, valid_to_ts IS NULL AS is_current
    FROM goat_versions
),
fact_sales_rows AS (
    SELECT l.order_line_code, l.order_code,
           CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key, o.order_date,
           o.customer_code, l.product_code, l.goat_code,
           CASE WHEN l.goat_code IS NOT NULL THEN 'goat' ELSE 'product' END AS line_type,
           l.quantity, l.unit_price, l.line_total, o.payment_method, o.status AS order_status
    FROM acc_line l JOIN acc_order o USING (order_code)
    WHERE o.order_date BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
),
fact_rental_rows AS (
    SELECT rental_code, CAST(strftime(rental_date, '%Y%m%d') AS INTEGER) AS start_date_key,
           CAST(strftime(return_date, '%Y%m%d') AS INTEGER) AS end_date_key,
           customer_code, goat_code, event_type,
           CAST(return_date - rental_date + 1 AS INTEGER) AS rental_days,
           rental_price, status AS rental_status, rental_date, return_date
    FROM acc_rental
    WHERE rental_date BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
      AND return_date BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
)
