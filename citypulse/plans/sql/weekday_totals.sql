-- Sum and count of 2020 daily turnstile totals per month and weekday (Monday = 0).
SELECT CAST(month(d) AS INTEGER) AS month_no, CAST(isodow(d) - 1 AS INTEGER) AS weekday_no,
       CAST(SUM(n) AS BIGINT) AS total, COUNT(n) AS days
FROM ({subway_2020}) GROUP BY 1, 2
