SELECT order_code, goat_code,
       CAST(CAST((20000 + n) // (2 * n) AS DECIMAL(10, 0)) / 10000 AS DECIMAL(5, 4)) AS weight_factor
FROM (SELECT order_code, goat_code, count(*) OVER (PARTITION BY order_code) AS n
      FROM acc_line WHERE goat_code IS NOT NULL)
