-- For-hire trips of both years and cumulative cases, long form.
WITH c AS (SELECT d, n, positive FROM ({mode_cases}) WHERE mode = 'fhv'),
b AS (SELECT d, n FROM ({mode_days}) WHERE mode = 'fhv' AND year(d) = 2019),
a AS (SELECT COALESCE(c.d, make_date(2020, month(b.d), day(b.d))) AS date, c.n AS c_n, b.n AS b_n, c.positive
      FROM c FULL JOIN b ON month(c.d) = month(b.d) AND day(c.d) = day(b.d))
SELECT date, '2020 order number' AS type, CAST(c_n AS BIGINT) AS number FROM a
UNION ALL SELECT date, '2019 order number', CAST(b_n AS BIGINT) FROM a
UNION ALL SELECT date, 'confirmed cases number', positive FROM a
