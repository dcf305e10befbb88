-- Weekly new cases and growth over the previous calendar week.
WITH w AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, COUNT(*) AS days, CAST(SUM(positive_increase) AS BIGINT) AS new_cases
           FROM ({cases_parsed}) GROUP BY 1)
SELECT a.week_start, a.days, a.new_cases, CASE WHEN b.new_cases = 0 THEN NULL ELSE a.new_cases / b.new_cases END AS growth
FROM w a LEFT JOIN w b ON b.week_start = CAST(a.week_start - INTERVAL 7 DAY AS DATE)
