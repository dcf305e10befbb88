-- Weekday and month numbers and labels of each date with turnstile readings.
SELECT d AS date, CAST(isodow(d) - 1 AS INTEGER) AS weekday_no, strftime(d, '%a') AS weekday,
       CAST(month(d) AS INTEGER) AS month_no, strftime(d, '%B') AS month
FROM (SELECT DISTINCT CAST(TRY_STRPTIME(date, '%m/%d/%Y') AS DATE) AS d FROM turnstile_readings) WHERE d IS NOT NULL
