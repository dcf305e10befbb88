-- Taxi trips per pickup date and borough, March to June 2020.
SELECT t.d AS pickup_date, z.borough, COUNT(*) AS trips
FROM ({taxi_days}) t LEFT JOIN taxi_zones z ON t.pu_location_id = z.location_id
WHERE t.d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30' GROUP BY 1, 2
