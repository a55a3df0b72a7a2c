, v AS (
    SELECT * FROM rental
    WHERE return_date IS NOT NULL AND return_date >= rental_date
      AND event_type IN ('photoshoot', 'birthday', 'petting_zoo', 'corporate', 'other')
      AND status IN ('booked', 'active', 'completed', 'cancelled') AND rental_price > 0
    QUALIFY row_number() OVER (PARTITION BY rental_code ORDER BY extracted_at DESC) = 1
)
SELECT rental_date, event_type, CAST(count(*) AS BIGINT) AS bookings, CAST(sum(rental_price) AS DECIMAL(20, 2)) AS revenue
FROM v WHERE status <> 'cancelled' GROUP BY 1, 2
