-- Turnstile entries per date, station and line, March to October 2020.
SELECT d AS date, station, linename, CAST(SUM(delta) AS BIGINT) AS entries FROM ({turnstile_deltas})
WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31' AND delta > 0 AND delta < 6000 GROUP BY 1, 2, 3
