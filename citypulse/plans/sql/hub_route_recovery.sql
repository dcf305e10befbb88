-- Per route out of the three hubs, March-October 2020 flights as a share of March-October 2019.
WITH f AS (
  SELECT d, upper(trim(origin)) AS origin, nullif(upper(trim(destination)), '') AS destination FROM ({flight_days})
), c AS (
  SELECT origin, destination,
         COUNT(*) FILTER (WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31') AS flights2019,
         COUNT(*) FILTER (WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31') AS flights2020
  FROM f
  WHERE (d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31')
    AND origin IN ('KJFK', 'KLGA', 'KEWR') AND destination IS NOT NULL
  GROUP BY 1, 2
)
SELECT origin, destination, flights2019, flights2020,
       CASE WHEN flights2019 > 0 THEN flights2020 / flights2019 END AS share
FROM c
