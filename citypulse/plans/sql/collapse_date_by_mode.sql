-- Per mode, the first 2020 day below half of the same 2019 day, and that ratio.
WITH s AS ({mode_days}),
y AS (SELECT c.mode, c.d, CASE WHEN b.n = 0 THEN NULL ELSE c.n / b.n END AS ratio
      FROM (SELECT * FROM s WHERE year(d) = 2020) c
      LEFT JOIN (SELECT * FROM s WHERE year(d) = 2019) b ON c.mode = b.mode AND month(c.d) = month(b.d) AND day(c.d) = day(b.d)),
f AS (SELECT mode, MIN(d) AS first_below_half, arg_min(ratio, d) AS ratio FROM y WHERE ratio < 0.5 GROUP BY 1)
SELECT m.mode, f.first_below_half, f.ratio FROM (VALUES ('taxi'), ('fhv'), ('flight'), ('subway')) m(mode) LEFT JOIN f ON m.mode = f.mode
