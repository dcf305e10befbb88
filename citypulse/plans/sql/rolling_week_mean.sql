-- Trailing seven-day mean of each mode's 2020 daily count over days that have counts.
WITH s AS (SELECT * FROM ({mode_days}) WHERE year(d) = 2020)
SELECT mode, d AS date,
       AVG(n) OVER (PARTITION BY mode ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS mean7,
       CAST(COUNT(n) OVER (PARTITION BY mode ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS INTEGER) AS days
FROM s
