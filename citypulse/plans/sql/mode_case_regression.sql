-- Per mode: least-squares line of count against cumulative cases and its R squared.
WITH s AS ({mode_cases})
SELECT mode, COUNT(*) AS days,
       CASE WHEN COUNT(*) >= 2 AND var_pop(positive) > 0 THEN regr_slope(n, positive) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND var_pop(positive) > 0 THEN regr_intercept(n, positive) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND var_pop(positive) > 0 AND var_pop(n) > 0 THEN regr_r2(n, positive) END AS r2
FROM s GROUP BY 1
