-- Per mode and ISO week: 2020 total against the same-numbered 2019 week's total.
WITH s AS ({mode_days}),
c AS (SELECT mode, weekofyear(d) AS week, SUM(n) AS current FROM s WHERE year(d) = 2020 GROUP BY 1, 2),
b AS (SELECT mode, weekofyear(d) AS week, SUM(n) AS baseline FROM s WHERE year(d) = 2019 GROUP BY 1, 2)
SELECT c.mode, CAST(c.week AS INTEGER) AS week, CAST(c.current AS BIGINT) AS current, CAST(b.baseline AS BIGINT) AS baseline,
       CASE WHEN b.baseline = 0 THEN NULL ELSE c.current / b.baseline END AS ratio
FROM c LEFT JOIN b ON c.mode = b.mode AND c.week = b.week
