-- Per device: readings and increments by category.
SELECT ca, unit, scp, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE delta IS NULL) AS first, COUNT(*) FILTER (WHERE delta = 0) AS zero,
       COUNT(*) FILTER (WHERE delta < 0) AS negative, COUNT(*) FILTER (WHERE delta >= 6000) AS large,
       COUNT(*) FILTER (WHERE delta > 0 AND delta < 6000) AS kept
FROM ({turnstile_deltas}) GROUP BY 1, 2, 3
