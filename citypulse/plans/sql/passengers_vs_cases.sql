-- Mean passengers per 2020 day next to cumulative cases.
SELECT date AS date2020, c_a AS avg2020, positive FROM ({taxi_pair}) WHERE c_n IS NOT NULL ORDER BY positive, date
