-- Distinct turnstile date texts and their dates.
SELECT DISTINCT date AS date_text, CAST(TRY_STRPTIME(date, '%m/%d/%Y') AS DATE) AS reading_date
FROM turnstile_readings WHERE date IS NOT NULL
