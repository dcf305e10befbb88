-- Days of each 2020 series without a case row.
SELECT s.mode, s.d AS date, CAST(s.n AS BIGINT) AS count FROM (SELECT * FROM ({mode_days}) WHERE year(d) = 2020) s
WHERE NOT EXISTS (SELECT 1 FROM ({cases_indicator}) i WHERE i.date = s.d)
