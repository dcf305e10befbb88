-- Taxi trips with their pickup date (NULL when the text is not a valid date-time).
SELECT CAST(TRY_STRPTIME(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS d, * FROM yellow_trips
