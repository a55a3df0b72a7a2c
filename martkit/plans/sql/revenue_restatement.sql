, o_last AS (SELECT order_code, arg_max(status, extracted_at) AS latest FROM o_valid GROUP BY ALL),
r_last AS (SELECT rental_code, arg_max(status, extracted_at) AS latest FROM r_valid GROUP BY ALL),
amounts AS (
    SELECT strftime(order_date, '%Y-%m') AS month, status, latest, line_total AS sale, CAST(0 AS DECIMAL(12, 2)) AS rent
    FROM acc_line JOIN acc_order USING (order_code) JOIN o_last USING (order_code)
    UNION ALL
    SELECT strftime(rental_date, '%Y-%m'), status, latest, CAST(0 AS DECIMAL(12, 2)), rental_price FROM acc_rental JOIN r_last USING (rental_code)
)
SELECT month,
       CAST(coalesce(sum(sale) FILTER (status <> 'cancelled'), 0) AS DECIMAL(22, 2)) AS reported_sales,
       CAST(coalesce(sum(sale) FILTER (latest <> 'cancelled'), 0) AS DECIMAL(22, 2)) AS restated_sales,
       CAST(coalesce(sum(rent) FILTER (status <> 'cancelled'), 0) AS DECIMAL(20, 2)) AS reported_rentals,
       CAST(coalesce(sum(rent) FILTER (latest <> 'cancelled'), 0) AS DECIMAL(20, 2)) AS restated_rentals,
       CAST(coalesce(sum(sale + rent) FILTER (latest <> 'cancelled'), 0)
            - coalesce(sum(sale + rent) FILTER (status <> 'cancelled'), 0) AS DECIMAL(24, 2)) AS change
FROM amounts WHERE status <> 'cancelled' OR latest <> 'cancelled' GROUP BY month
