-- Per station, the first 2020 month from May whose entries reach half of the same 2019 month.
WITH m AS (
  SELECT station, month(d) AS month,
         SUM(CASE WHEN d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' THEN delta ELSE 0 END) AS e2019,
         SUM(CASE WHEN d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31' THEN delta ELSE 0 END) AS e2020
  FROM ({turnstile_deltas})
  WHERE (d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31')
    AND delta > 0 AND delta < 6000
  GROUP BY 1, 2
), r AS (
  SELECT station, month, e2020 / e2019 AS share FROM m WHERE month >= 5 AND e2019 > 0
), f AS (
  SELECT station, MIN(month) AS recovery_month FROM r WHERE share >= 0.5 GROUP BY 1
)
SELECT s.station,
       (SELECT COUNT(*) FROM r WHERE r.station = s.station) AS months_compared,
       f.recovery_month,
       r.share
FROM (SELECT DISTINCT station FROM m) s
LEFT JOIN f ON f.station = s.station
LEFT JOIN r ON r.station = f.station AND r.month = f.recovery_month
