-- Taxi trips and mean passengers per pickup date and zone, whole table.
SELECT d AS pickup_date, pu_location_id, COUNT(*) AS trips, AVG(passenger_count) AS passengers_mean
FROM ({taxi_days}) WHERE d IS NOT NULL GROUP BY 1, 2
