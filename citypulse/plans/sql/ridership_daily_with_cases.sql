-- Turnstile entries per reading date in March to October 2020, joined to cumulative cases.
WITH r AS (
  SELECT ca, unit, scp, TRY_STRPTIME(date || ' ' || time, '%m/%d/%Y %H:%M:%S') AS ts, entries FROM turnstile_readings
), d AS (
  SELECT CAST(ts AS DATE) AS d, entries - LAG(entries) OVER (PARTITION BY ca, unit, scp ORDER BY ts, entries) AS delta
  FROM r WHERE ts IS NOT NULL
), s AS (
  SELECT d, CAST(SUM(delta) AS BIGINT) AS c FROM d
  WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31' AND delta > 0 AND delta < 6000 GROUP BY 1
), i AS (
  {cases_indicator}
)
SELECT s.d AS date2020, s.c AS count2020, CAST(i.positive AS BIGINT) AS positive FROM s JOIN i ON s.d = i.date ORDER BY 1
