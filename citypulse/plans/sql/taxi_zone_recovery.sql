-- Per pickup zone, March-June 2020 trips as a share of March-June 2019.
WITH c AS (
  SELECT pu_location_id,
         COUNT(*) FILTER (WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-06-30') AS trips2019,
         COUNT(*) FILTER (WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30') AS trips2020
  FROM ({taxi_days})
  WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30'
  GROUP BY 1
)
SELECT c.pu_location_id, z.borough, z.zone, trips2019, trips2020,
       CASE WHEN trips2019 = 0 THEN NULL ELSE trips2020 / trips2019 END AS share
FROM c LEFT JOIN taxi_zones z ON c.pu_location_id = z.location_id
