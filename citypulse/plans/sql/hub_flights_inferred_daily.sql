-- Hub flights per day as given, and those found by filling in a missing end from the aircraft's neighbouring flights.
WITH f AS (SELECT * FROM ({flight_days})),
g AS (
  SELECT d, origin, destination,
    CASE WHEN origin IS NULL THEN (SELECT MIN(e.destination) FROM flight_list e WHERE e.icao24 = f.icao24 AND e.firstseen =
      (SELECT MAX(firstseen) FROM flight_list b WHERE b.icao24 = f.icao24 AND b.firstseen < f.firstseen)) END AS came_from,
    CASE WHEN destination IS NULL THEN (SELECT MIN(e.origin) FROM flight_list e WHERE e.icao24 = f.icao24 AND e.firstseen =
      (SELECT MIN(firstseen) FROM flight_list a WHERE a.icao24 = f.icao24 AND a.firstseen > f.firstseen)) END AS went_to
  FROM f WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31'
), h AS (
  SELECT d, COALESCE(origin IN ('KJFK', 'KLGA', 'KEWR'), FALSE) OR COALESCE(destination IN ('KJFK', 'KLGA', 'KEWR'), FALSE) AS given,
         COALESCE(came_from IN ('KJFK', 'KLGA', 'KEWR'), FALSE) OR COALESCE(went_to IN ('KJFK', 'KLGA', 'KEWR'), FALSE) AS found FROM g
)
SELECT d AS date, COUNT(*) FILTER (given) AS flights, COUNT(*) FILTER (found AND NOT given) AS inferred FROM h
WHERE given OR found GROUP BY d
