-- Per mode and 2020 day: count, same calendar day of 2019, ratio.
WITH s AS ({mode_days})
SELECT c.mode, c.d AS date, CAST(c.n AS BIGINT) AS current, CAST(b.n AS BIGINT) AS baseline,
       CASE WHEN b.n = 0 THEN NULL ELSE c.n / b.n END AS ratio
FROM (SELECT * FROM s WHERE year(d) = 2020) c
LEFT JOIN (SELECT * FROM s WHERE year(d) = 2019) b ON c.mode = b.mode AND month(c.d) = month(b.d) AND day(c.d) = day(b.d)
