SELECT date_key, full_date, CAST(isodow(full_date) AS SMALLINT) AS day_of_week,
       rpad(strftime(full_date, '%A'), 9, ' ') AS day_name, CAST(day(full_date) AS SMALLINT) AS day_of_month,
       month_num, month_name, quarter, year, is_weekend
FROM calendar
