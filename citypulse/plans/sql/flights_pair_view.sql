-- 2020 hub-flight series joined to cases, next to the 2019 series, paired by month and day.
SELECT COALESCE(c.d, make_date(2020, month(b.d), day(b.d))) AS date, c.n AS current, b.n AS baseline, c.positive
FROM (
  SELECT s.d, s.n, CAST(i.positive AS BIGINT) AS positive FROM (
    SELECT d, COUNT(*) AS n FROM ({flight_days}) WHERE (origin IN ('KJFK','KLGA','KEWR') OR destination IN ('KJFK','KLGA','KEWR'))
      AND d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31' GROUP BY 1) s
  JOIN ({cases_indicator}) i ON s.d = i.date
) c
FULL JOIN (
  SELECT d, COUNT(*) AS n FROM ({flight_days}) WHERE (origin IN ('KJFK','KLGA','KEWR') OR destination IN ('KJFK','KLGA','KEWR'))
    AND d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' GROUP BY 1
) b ON month(c.d) = month(b.d) AND day(c.d) = day(b.d)
