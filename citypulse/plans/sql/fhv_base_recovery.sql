-- Per normalised dispatching base, March-June 2020 for-hire trips as a share of March-June 2019.
WITH c AS (
  SELECT NULLIF(upper(trim(dispatching_base_num)), '') AS base,
         COUNT(*) FILTER (WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-06-30') AS trips2019,
         COUNT(*) FILTER (WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30') AS trips2020
  FROM ({fhv_days})
  WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30'
  GROUP BY 1
)
SELECT base, trips2019, trips2020, CASE WHEN trips2019 > 0 THEN trips2020 / trips2019 END AS share FROM c
