-- Long year-over-year hub-flight table.
WITH a AS ({flights_pair})
SELECT date, '2020 flight number' AS year, current AS count FROM a
UNION ALL SELECT date, '2019 flight number', baseline FROM a
