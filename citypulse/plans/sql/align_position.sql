-- 2020 and 2019 daily hub flights paired by rank of date.
WITH c AS (
  SELECT ROW_NUMBER() OVER (ORDER BY s.d) AS position, s.d AS date, s.n AS current, CAST(i.positive AS BIGINT) AS positive FROM (
    SELECT d, COUNT(*) AS n FROM ({flight_days}) WHERE (origin IN ('KJFK','KLGA','KEWR') OR destination IN ('KJFK','KLGA','KEWR'))
      AND d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31' GROUP BY 1) s
  JOIN ({cases_indicator}) i ON s.d = i.date
), b AS (
  SELECT ROW_NUMBER() OVER (ORDER BY d) AS position, n AS baseline FROM (
    SELECT d, COUNT(*) AS n FROM ({flight_days}) WHERE (origin IN ('KJFK','KLGA','KEWR') OR destination IN ('KJFK','KLGA','KEWR'))
      AND d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' GROUP BY 1)
)
SELECT CAST(COALESCE(c.position, b.position) AS BIGINT) AS position, c.date, c.current, b.baseline, c.positive
FROM c FULL JOIN b ON c.position = b.position
