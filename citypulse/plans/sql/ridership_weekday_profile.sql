-- Mean 2020 daily turnstile entries per month and weekday, calendar order.
SELECT strftime(make_date(2020, m, 1), '%B') AS month, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][w + 1] AS weekday, avg_ridership
FROM (SELECT month(d) AS m, isodow(d) - 1 AS w, CAST(SUM(n) AS DOUBLE) / COUNT(n) AS avg_ridership FROM ({subway_2020}) GROUP BY 1, 2)
ORDER BY m, w
