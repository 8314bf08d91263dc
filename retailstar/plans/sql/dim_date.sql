SELECT CAST(date_sk AS BIGINT) AS date_sk, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, strftime(date, '%A') AS day_name,
       CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       strftime(date, '%B') AS month_name
FROM d_date
