-- Parsed case rows plus (2020-03-01, 0, 0) when that date is absent.
WITH p AS ({cases_parsed})
SELECT date, positive, positive_increase FROM p
UNION ALL SELECT DATE '2020-03-01', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM p WHERE date = DATE '2020-03-01')
