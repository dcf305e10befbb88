-- Taxi 2020 series with cases, full-joined to the 2019 series by month and day.
SELECT COALESCE(c.d, make_date(2020, month(b.d), day(b.d))) AS date, c.n AS c_n, c.a AS c_a, c.positive, b.n AS b_n, b.a AS b_a
FROM (
  SELECT t.d, t.n, t.a, CAST(i.positive AS BIGINT) AS positive FROM (
    SELECT d, COUNT(*) AS n, AVG(passenger_count) AS a FROM ({taxi_days}) WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30' GROUP BY 1) t
  JOIN ({cases_indicator}) i ON t.d = i.date
) c FULL JOIN (
  SELECT d, COUNT(*) AS n, AVG(passenger_count) AS a FROM ({taxi_days}) WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' GROUP BY 1
) b ON month(c.d) = month(b.d) AND day(c.d) = day(b.d)
