-- Turnstile entries per reading date, 2019-03-01 .. 2019-10-31: sum of increments strictly between 0 and 6000.
WITH r AS (
  SELECT ca, unit, scp, TRY_STRPTIME(date || ' ' || time, '%m/%d/%Y %H:%M:%S') AS ts, entries FROM turnstile_readings
), d AS (
  SELECT CAST(ts AS DATE) AS d, entries - LAG(entries) OVER (PARTITION BY ca, unit, scp ORDER BY ts, entries) AS delta
  FROM r WHERE ts IS NOT NULL
)
SELECT d AS date, CAST(SUM(delta) AS BIGINT) AS count2019 FROM d
WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' AND delta > 0 AND delta < 6000
GROUP BY 1 ORDER BY 1
