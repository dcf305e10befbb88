-- Distinct pickup texts and their dates.
SELECT DISTINCT tpep_pickup_datetime AS pickup_text, CAST(TRY_STRPTIME(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
