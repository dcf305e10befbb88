-- Case rows with parsed dates; unparsable dates dropped.
SELECT * FROM (
  SELECT CAST(COALESCE(TRY_STRPTIME(date, '%Y%m%d'), TRY_STRPTIME(date, '%Y-%m-%d'), TRY_STRPTIME(date, '%m/%d/%Y')) AS DATE) AS date,
         positive, positive_increase
  FROM case_counts) WHERE date IS NOT NULL
