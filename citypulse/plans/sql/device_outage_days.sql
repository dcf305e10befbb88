-- (device, date) in March to October 2020 without readings, for devices that report in the period.
WITH r AS (SELECT DISTINCT ca, unit, scp, CAST(TRY_STRPTIME(date, '%m/%d/%Y') AS DATE) AS d FROM turnstile_readings),
dev AS (SELECT DISTINCT ca, unit, scp FROM r WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31'),
cal AS (SELECT CAST(unnest(generate_series(DATE '2020-03-01', DATE '2020-10-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT dev.ca, dev.unit, dev.scp, cal.date FROM dev CROSS JOIN cal
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ca = dev.ca AND r.unit = dev.unit AND r.scp = dev.scp AND r.d = cal.date)
