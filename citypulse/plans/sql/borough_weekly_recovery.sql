-- Per pickup borough and ISO week, March-June 2020 taxi trips against the same-numbered 2019 week; whole weeks only.
WITH t AS (
  SELECT d, pu_location_id FROM ({taxi_days})
  WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30'
), w AS (
  SELECT z.borough, weekofyear(t.d) AS week,
         SUM(CASE WHEN year(t.d) = 2020 THEN 1 ELSE 0 END) AS current,
         SUM(CASE WHEN year(t.d) = 2019 THEN 1 ELSE 0 END) AS baseline
  FROM t LEFT JOIN taxi_zones z ON t.pu_location_id = z.location_id
  GROUP BY 1, 2
)
SELECT borough, CAST(week AS INTEGER) AS week, CAST(current AS BIGINT) AS current, CAST(baseline AS BIGINT) AS baseline,
       CASE WHEN baseline = 0 THEN NULL ELSE current / baseline END AS ratio
FROM w
WHERE week BETWEEN 10 AND 26
