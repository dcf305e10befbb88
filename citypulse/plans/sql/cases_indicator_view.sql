-- Shared by the with-cases oracles: the prepared indicator as a CTE body.
SELECT date, positive FROM (
  WITH parsed AS (
    SELECT CAST(COALESCE(TRY_STRPTIME(date, '%Y%m%d'), TRY_STRPTIME(date, '%Y-%m-%d'), TRY_STRPTIME(date, '%m/%d/%Y')) AS DATE) AS date,
           positive
    FROM case_counts
  )
  SELECT date, positive FROM parsed WHERE date IS NOT NULL
  UNION ALL
  SELECT DATE '2020-03-01', 0 WHERE NOT EXISTS (SELECT 1 FROM parsed WHERE date = DATE '2020-03-01')
) WHERE date BETWEEN DATE '2020-03-01' AND DATE '2020-10-31'
