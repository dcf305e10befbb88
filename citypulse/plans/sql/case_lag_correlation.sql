-- Per mode and lag: pairs and Pearson correlation of the 2020 count on d with new cases on d + lag.
WITH s AS (SELECT * FROM ({mode_days}) WHERE year(d) = 2020),
c AS (SELECT date, positive_increase AS x FROM ({cases_parsed})),
l AS (SELECT CAST(unnest(range(-14, 15)) AS INTEGER) AS lag),
p AS (SELECT s.mode, l.lag, CAST(s.n AS DOUBLE) AS y, CAST(c.x AS DOUBLE) AS x
      FROM s JOIN l ON TRUE LEFT JOIN c ON c.date = CAST(s.d + l.lag * INTERVAL 1 DAY AS DATE))
SELECT mode, lag, COUNT(x) FILTER (WHERE y IS NOT NULL) AS pairs,
       CASE WHEN COUNT(x) >= 2 AND var_pop(x) > 0 AND var_pop(CASE WHEN x IS NOT NULL THEN y END) > 0 THEN corr(y, x) END AS pearson
FROM p GROUP BY 1, 2
