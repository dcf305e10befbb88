-- Flights touching the hubs per flight date in March to October 2020, joined to cumulative cases.
WITH s AS (
  SELECT CAST(TRY_STRPTIME(LEFT(day, 10), '%Y-%m-%d') AS DATE) AS d, COUNT(*) AS c
  FROM flight_list
  WHERE (origin IN ('KJFK', 'KLGA', 'KEWR') OR destination IN ('KJFK', 'KLGA', 'KEWR'))
    AND CAST(TRY_STRPTIME(LEFT(day, 10), '%Y-%m-%d') AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-10-31'
  GROUP BY 1
), i AS (
  {cases_indicator}
)
SELECT s.d AS date2020, s.c AS count2020, CAST(i.positive AS BIGINT) AS positive FROM s JOIN i ON s.d = i.date ORDER BY 1
