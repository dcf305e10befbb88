-- Turnstile entries per clock hour, each increment spread evenly over the time since the device's previous reading.
WITH r AS (
  SELECT CAST(epoch(reading_time) AS BIGINT) AS till, delta,
         LAG(CAST(epoch(reading_time) AS BIGINT)) OVER (PARTITION BY ca, unit, scp ORDER BY reading_time, entries) AS since
  FROM ({turnstile_deltas})
), k AS (SELECT * FROM r WHERE delta > 0 AND delta < 6000),
h AS (SELECT *, UNNEST(range(since // 3600, GREATEST(since // 3600, (till - 1) // 3600) + 1)) AS clock FROM k),
s AS (
  SELECT clock, CASE WHEN till > since THEN delta * (LEAST(till, (clock + 1) * 3600) - GREATEST(since, clock * 3600)) / (till - since) ELSE delta END AS part
  FROM h
), d AS (SELECT CAST(DATE '1970-01-01' + CAST(clock // 24 AS INT) AS DATE) AS date, CAST(clock % 24 AS INT) AS hour, SUM(part) AS entries FROM s GROUP BY clock)
SELECT * FROM d WHERE date BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR date BETWEEN DATE '2020-03-01' AND DATE '2020-10-31'
