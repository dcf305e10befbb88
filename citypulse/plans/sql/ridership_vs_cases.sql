-- Per 2020 turnstile day: entries of both years and cumulative cases.
SELECT c.d AS date, c.n AS count2020, b.n AS count2019, c.positive
FROM ({subway_2020}) c
LEFT JOIN (
  SELECT d, CAST(SUM(delta) AS BIGINT) AS n FROM ({turnstile_deltas})
  WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' AND delta > 0 AND delta < 6000 GROUP BY 1
) b ON month(c.d) = month(b.d) AND day(c.d) = day(b.d)
ORDER BY c.positive, c.d
