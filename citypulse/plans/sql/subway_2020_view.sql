-- 2020 daily turnstile entries joined to cases.
SELECT s.d, s.n, CAST(i.positive AS BIGINT) AS positive FROM (
  SELECT d, CAST(SUM(delta) AS BIGINT) AS n FROM ({turnstile_deltas})
  WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31' AND delta > 0 AND delta < 6000 GROUP BY 1) s
JOIN ({cases_indicator}) i ON s.d = i.date
