-- Rows per trip table and reason whose pickup cannot be placed in 2019-2020.
WITH y AS (SELECT 'yellow' AS source, tpep_pickup_datetime AS t FROM yellow_trips
           UNION ALL SELECT 'fhv', pickup_datetime FROM fhv_trips),
r AS (SELECT source, CASE WHEN t IS NULL THEN 'null'
                          WHEN TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'invalid'
                          WHEN CAST(TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S') AS DATE) NOT BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' THEN 'out_of_range' END AS reason
      FROM y)
SELECT source, reason, COUNT(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
