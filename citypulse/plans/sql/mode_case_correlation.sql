-- Per mode: days, Pearson and Spearman (average ranks) correlation of count with cumulative cases.
WITH s AS ({mode_cases}),
r AS (SELECT mode, CAST(n AS DOUBLE) AS x, CAST(positive AS DOUBLE) AS y,
             (RANK() OVER (PARTITION BY mode ORDER BY n) + (COUNT(*) OVER (PARTITION BY mode, n) - 1) / 2.0) AS rx,
             (RANK() OVER (PARTITION BY mode ORDER BY positive) + (COUNT(*) OVER (PARTITION BY mode, positive) - 1) / 2.0) AS ry
      FROM s)
SELECT mode, COUNT(*) AS days,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
       CASE WHEN COUNT(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS spearman
FROM r GROUP BY 1
