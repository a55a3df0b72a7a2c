SELECT tbl, col, value, CAST(count(*) AS BIGINT) AS "rows" FROM (
    SELECT 'breed' AS tbl, 'size_category' AS col, size_category AS value FROM breed
    WHERE size_category NOT IN ('mini', 'dwarf', 'standard')
    UNION ALL SELECT 'goat', 'gender', gender FROM goat WHERE gender NOT IN ('male', 'female')
    UNION ALL SELECT 'goat', 'health_status', health_status FROM goat
    WHERE health_status NOT IN ('healthy', 'vaccinated', 'quarantine')
    UNION ALL SELECT 'order_header', 'status', status FROM order_header
    WHERE status NOT IN ('new', 'processing', 'shipped', 'delivered', 'cancelled')
    UNION ALL SELECT 'order_header', 'payment_method', payment_method FROM order_header
    WHERE payment_method NOT IN ('card', 'cash', 'transfer')
    UNION ALL SELECT 'rental', 'event_type', event_type FROM rental
    WHERE event_type NOT IN ('photoshoot', 'birthday', 'petting_zoo', 'corporate', 'other')
    UNION ALL SELECT 'rental', 'status', status FROM rental
    WHERE status NOT IN ('booked', 'active', 'completed', 'cancelled')
) GROUP BY tbl, col, value
