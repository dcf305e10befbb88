-- Computed 2020 daily entries against the published subway ridership.
WITH c AS (
  SELECT d, CAST(SUM(delta) AS BIGINT) AS computed FROM ({turnstile_deltas})
  WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31' AND delta > 0 AND delta < 6000 GROUP BY 1
), r AS (
  SELECT CAST(TRY_STRPTIME(date, '%m/%d/%Y') AS DATE) AS d, subway_ridership AS reported FROM ridership_reported
)
SELECT COALESCE(c.d, r.d) AS date, c.computed, r.reported,
       CASE WHEN r.reported = 0 THEN NULL ELSE c.computed / r.reported END AS ratio
FROM c FULL JOIN (SELECT * FROM r WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31') r ON c.d = r.d
