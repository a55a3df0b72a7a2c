SELECT goat_code, name, breed_name, size_category, gender, color, health_status,
       CAST(m // 12 AS VARCHAR) || ' y ' || CAST(m % 12 AS VARCHAR) || ' m' AS age
FROM (
    SELECT g.*, b.breed_name, b.size_category,
           (2026 - year(g.birth_date)) * 12 + 1 - month(g.birth_date)
             - CASE WHEN 1 < day(g.birth_date) THEN 1 ELSE 0 END AS m
    FROM acc_goat g JOIN acc_breed b USING (breed_code)
    WHERE g.available
)
ORDER BY breed_name, name, goat_code
