-- Taxi trips with pickup date in March to June 2020.
SELECT tpep_pickup_datetime, d AS pickup_date, passenger_count FROM ({taxi_days})
WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30'
