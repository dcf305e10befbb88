-- (mode, day, count, positive) of the four 2020 series joined to cumulative cases.
SELECT s.mode, s.d, CAST(s.n AS BIGINT) AS n, CAST(i.positive AS BIGINT) AS positive
FROM (SELECT * FROM ({mode_days}) WHERE year(d) = 2020) s JOIN ({cases_indicator}) i ON s.d = i.date
