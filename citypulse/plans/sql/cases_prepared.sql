-- Parsed, seeded (2020-03-01, 0, 0 when absent) and bounded case indicator.
WITH parsed AS (
  SELECT CAST(COALESCE(TRY_STRPTIME(date, '%Y%m%d'), TRY_STRPTIME(date, '%Y-%m-%d'), TRY_STRPTIME(date, '%m/%d/%Y')) AS DATE) AS date,
         CAST(positive AS BIGINT) AS positive, CAST(positive_increase AS BIGINT) AS positive_increase
  FROM case_counts
), seeded AS (
  SELECT * FROM parsed WHERE date IS NOT NULL
  UNION ALL
  SELECT DATE '2020-03-01', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM parsed WHERE date = DATE '2020-03-01')
)
SELECT date, positive, positive_increase FROM seeded
WHERE date BETWEEN DATE '2020-03-01' AND DATE '2020-10-31'
ORDER BY date
