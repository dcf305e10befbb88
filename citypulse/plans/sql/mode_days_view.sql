-- (mode, day, count) of every mode over its baseline and current periods, before any case join.
SELECT * FROM (
  SELECT 'taxi' AS mode, d, COUNT(*) AS n FROM ({taxi_days})
   WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30' GROUP BY 1, 2
  UNION ALL
  SELECT 'fhv', d, COUNT(*) FROM ({fhv_days})
   WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30' GROUP BY 1, 2
  UNION ALL
  SELECT 'flight', d, COUNT(*) FROM ({flight_days})
   WHERE (origin IN ('KJFK','KLGA','KEWR') OR destination IN ('KJFK','KLGA','KEWR'))
     AND (d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31') GROUP BY 1, 2
  UNION ALL
  SELECT 'subway', d, CAST(SUM(delta) AS BIGINT) FROM ({turnstile_deltas})
   WHERE (d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31') AND delta > 0 AND delta < 6000 GROUP BY 1, 2
) AS t(mode, d, n)
