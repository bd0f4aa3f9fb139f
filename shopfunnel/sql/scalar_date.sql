-- Date functions on every distinct event_date.
WITH d AS (SELECT DISTINCT event_date, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day FROM site_events)
SELECT event_date, day, CAST(date_trunc('week', day) AS DATE) AS week, CAST(month(day) AS INTEGER) AS month,
       strftime(day, '%Y-%m-%d') AS day_text, CAST(isodow(day) - 1 AS INTEGER) AS weekday,
       CAST(day - INTERVAL 364 DAY AS DATE) AS year_before
FROM d
