-- The calendar: one row per day from 2015-01-01 to 2020-12-31, keyed by days since 2014-12-31.
SELECT CAST(d - DATE '2014-12-31' AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(isodow(d) - 1 AS SMALLINT) AS day_of_week, dayname(d) AS day_name,
       CAST(day(d) AS SMALLINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
       CAST(week(d) AS SMALLINT) AS week_of_year, CAST(month(d) AS SMALLINT) AS month_num,
       monthname(d) AS month_name, CAST(quarter(d) AS SMALLINT) AS quarter, CAST(year(d) AS SMALLINT) AS year,
       isodow(d) >= 6 AS is_weekend, false AS is_holiday
FROM (SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2020-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
