-- Turnstile entries of both years by calendar day, long form.
WITH c AS (SELECT d, n FROM ({mode_cases}) WHERE mode = 'subway'),
b AS (SELECT d, n FROM ({mode_days}) WHERE mode = 'subway' AND year(d) = 2019),
a AS (SELECT COALESCE(c.d, make_date(2020, month(b.d), day(b.d))) AS date, c.n AS c_n, b.n AS b_n
      FROM c FULL JOIN b ON month(c.d) = month(b.d) AND day(c.d) = day(b.d))
SELECT date, '2020 MTA ridership number' AS year, CAST(c_n AS BIGINT) AS count FROM a
UNION ALL SELECT date, '2019 MTA ridership number', CAST(b_n AS BIGINT) FROM a
