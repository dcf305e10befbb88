-- Yellow-taxi trips and mean passengers per pickup date, 2019-03-01 .. 2019-06-30.
SELECT CAST(TRY_STRPTIME(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS date2019,
       COUNT(*) AS count2019, AVG(passenger_count) AS avg2019
FROM yellow_trips
WHERE CAST(TRY_STRPTIME(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-06-30'
GROUP BY 1 ORDER BY 1
