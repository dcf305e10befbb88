-- Each valid turnstile reading with its entries minus the device's previous reading's entries.
WITH r AS (
  SELECT ca, unit, scp, TRY_STRPTIME(date || ' ' || time, '%m/%d/%Y %H:%M:%S') AS reading_time, entries
  FROM turnstile_readings
)
SELECT ca, unit, scp, reading_time, entries,
       entries - LAG(entries) OVER (PARTITION BY ca, unit, scp ORDER BY reading_time, entries) AS delta
FROM r WHERE reading_time IS NOT NULL
