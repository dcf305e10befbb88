-- Per 2020 date: hub flights and distinct aircraft.
SELECT d AS date, COUNT(*) AS flights, COUNT(DISTINCT icao24) AS aircraft FROM ({flight_days})
WHERE (origin IN ('KJFK','KLGA','KEWR') OR destination IN ('KJFK','KLGA','KEWR')) AND d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31'
GROUP BY 1
