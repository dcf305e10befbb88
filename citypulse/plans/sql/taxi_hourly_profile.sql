-- Mean taxi trips per pickup hour per day, per month of March to June 2019 and 2020.
WITH t AS (
  SELECT TRY_STRPTIME(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS ts FROM yellow_trips
), k AS (
  SELECT CAST(ts AS DATE) AS d, hour(ts) AS h FROM t
  WHERE CAST(ts AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' OR CAST(ts AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-06-30'
), days AS (SELECT year(d) AS y, month(d) AS m, COUNT(DISTINCT d) AS days FROM k GROUP BY 1, 2)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(h AS INTEGER) AS hour, COUNT(*) AS trips,
       ANY_VALUE(days.days) AS days, COUNT(*) / ANY_VALUE(days.days) AS mean_per_day
FROM k JOIN days ON year(k.d) = days.y AND month(k.d) = days.m GROUP BY 1, 2, 3
