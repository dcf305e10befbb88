-- Turnstile exits per date, March to October of 2019 and 2020.
SELECT d AS date, CAST(SUM(exit_delta) AS BIGINT) AS exits FROM ({turnstile_deltas})
WHERE (d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31')
  AND exit_delta > 0 AND exit_delta < 6000 GROUP BY 1
