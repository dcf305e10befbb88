-- Taxi pickups at the airports and flights arriving at the hubs per day of both springs, and their ratio.
SELECT date, CAST(SUM(pickup) AS BIGINT) AS pickups, CAST(SUM(arrival) AS BIGINT) AS arrivals,
       SUM(pickup) / NULLIF(SUM(arrival), 0) AS per_arrival
FROM (
  SELECT CAST(TRY_STRPTIME(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, 1 AS pickup, 0 AS arrival FROM yellow_trips
   WHERE pu_location_id IN (SELECT location_id FROM taxi_zones WHERE service_zone IN ('Airports', 'EWR'))
  UNION ALL
  SELECT d, 0, 1 FROM ({flight_days}) WHERE destination IN ('KJFK', 'KLGA', 'KEWR')
)
WHERE date BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' OR date BETWEEN DATE '2020-03-01' AND DATE '2020-06-30'
GROUP BY date
