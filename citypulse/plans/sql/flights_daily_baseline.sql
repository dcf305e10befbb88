-- Flights touching KJFK, KLGA or KEWR per flight date, 2019-03-01 .. 2019-10-31.
SELECT CAST(TRY_STRPTIME(LEFT(day, 10), '%Y-%m-%d') AS DATE) AS date, COUNT(*) AS count2019
FROM flight_list
WHERE (origin IN ('KJFK', 'KLGA', 'KEWR') OR destination IN ('KJFK', 'KLGA', 'KEWR'))
  AND CAST(TRY_STRPTIME(LEFT(day, 10), '%Y-%m-%d') AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-10-31'
GROUP BY 1 ORDER BY 1
