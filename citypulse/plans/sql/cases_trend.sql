-- Seeded case table in long form; NULL values keep their rows.
WITH p AS ({cases_parsed}), s AS (
  SELECT date, positive, positive_increase FROM p
  UNION ALL SELECT DATE '2020-03-01', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM p WHERE date = DATE '2020-03-01')
)
SELECT date, 'confirmed cases number' AS metric, CAST(positive AS BIGINT) AS number FROM s
UNION ALL SELECT date, 'Increased cases number', CAST(positive_increase AS BIGINT) FROM s
