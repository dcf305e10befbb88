-- Departures and arrivals per date at each hub, March to October 2020.
WITH f AS (SELECT * FROM ({flight_days}) WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31'),
m AS (SELECT d, origin AS code, 1 AS dep, 0 AS arr FROM f UNION ALL SELECT d, destination, 0, 1 FROM f)
SELECT d AS date, code AS hub, CAST(SUM(dep) AS BIGINT) AS departures, CAST(SUM(arr) AS BIGINT) AS arrivals
FROM m WHERE code IN ('KJFK', 'KLGA', 'KEWR') GROUP BY 1, 2
