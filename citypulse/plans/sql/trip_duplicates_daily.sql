-- Per pickup date: taxi rows, distinct rows (equal in every column) and repeats.
WITH g AS (SELECT COLUMNS(*), COUNT(*) AS n FROM yellow_trips GROUP BY ALL),
dated AS (SELECT CAST(TRY_STRPTIME(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS d, n FROM g)
SELECT d AS pickup_date, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeats
FROM dated WHERE d IS NOT NULL GROUP BY 1
