-- Trips and revenue of both springs at four levels, from years down to payment types.
WITH t AS (
  SELECT CAST(TRY_STRPTIME(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS d, pu_location_id, payment_type, total_amount FROM yellow_trips
), z AS (SELECT location_id, MIN(borough) AS borough FROM taxi_zones GROUP BY 1),
p AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, borough, payment_type, total_amount
  FROM t LEFT JOIN z ON pu_location_id = location_id
  WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30'
)
SELECT 0 AS depth, year, NULL AS month, NULL AS borough, NULL AS payment_type, COUNT(*), ROUND(SUM(total_amount), 2) FROM p GROUP BY year
UNION ALL SELECT 1, year, month, NULL, NULL, COUNT(*), ROUND(SUM(total_amount), 2) FROM p GROUP BY year, month
UNION ALL SELECT 2, year, month, borough, NULL, COUNT(*), ROUND(SUM(total_amount), 2) FROM p GROUP BY year, month, borough
UNION ALL SELECT 3, year, month, borough, payment_type, COUNT(*), ROUND(SUM(total_amount), 2) FROM p GROUP BY year, month, borough, payment_type
