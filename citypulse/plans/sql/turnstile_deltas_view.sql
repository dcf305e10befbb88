-- Valid turnstile readings with entries and exits increments over the device's previous reading.
SELECT ca, unit, scp, station, linename, reading_time, CAST(reading_time AS DATE) AS d, entries, exits,
       entries - LAG(entries) OVER (PARTITION BY ca, unit, scp ORDER BY reading_time, entries) AS delta,
       exits - LAG(exits) OVER (PARTITION BY ca, unit, scp ORDER BY reading_time, exits) AS exit_delta
FROM (SELECT *, TRY_STRPTIME(date || ' ' || time, '%m/%d/%Y %H:%M:%S') AS reading_time FROM turnstile_readings)
WHERE reading_time IS NOT NULL
