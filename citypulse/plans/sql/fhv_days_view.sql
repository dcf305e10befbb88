-- For-hire trips with their pickup date.
SELECT CAST(TRY_STRPTIME(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS d, * FROM fhv_trips
