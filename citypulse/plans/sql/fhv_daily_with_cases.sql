-- For-hire trips per pickup date in March to June 2020, joined to cumulative cases.
WITH s AS (
  SELECT CAST(TRY_STRPTIME(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS d, COUNT(*) AS c
  FROM fhv_trips
  WHERE CAST(TRY_STRPTIME(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-06-30'
  GROUP BY 1
), i AS (
  {cases_indicator}
)
SELECT s.d AS date2020, s.c AS count2020, CAST(i.positive AS BIGINT) AS positive FROM s JOIN i ON s.d = i.date ORDER BY 1
