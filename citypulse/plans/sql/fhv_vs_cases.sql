-- For-hire trips per 2020 day next to cumulative cases, by case count then date.
SELECT d AS date2020, CAST(n AS BIGINT) AS count2020, positive FROM ({mode_cases}) WHERE mode = 'fhv' ORDER BY positive, d
