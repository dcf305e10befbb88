WITH trips AS (
    SELECT CAST(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS up,
           CAST(try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS down, *
    FROM yellow_trips
    WHERE pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265)
      AND trip_distance > 0 AND isfinite(trip_distance)
), routes AS (
    SELECT month(up) AS month, pu_location_id, do_location_id, count(*) AS n,
           median(trip_distance / (epoch(down - up) / 3600)) FILTER (year(up) = 2019) AS mph2019,
           median(trip_distance / (epoch(down - up) / 3600)) FILTER (year(up) = 2020) AS mph2020
    FROM trips
    WHERE down > up AND year(up) IN (2019, 2020) AND month(up) BETWEEN 3 AND 6
    GROUP BY ALL
)
SELECT CAST(month AS INTEGER) AS month, count(*) AS routes, CAST(sum(n) AS BIGINT) AS trips,
       sum(mph2019 * n) / sum(n) AS mph2019, sum(mph2020 * n) / sum(n) AS mph2020,
       sum(mph2020 * n) / sum(mph2019 * n) AS ratio
FROM routes
WHERE mph2019 IS NOT NULL AND mph2020 IS NOT NULL
GROUP BY month
