-- Per day of March-October 2019 and 2020: all tracked flights, those touching a hub, and the share.
WITH c AS (
  SELECT d AS date, COUNT(*) AS flights,
         COUNT(*) FILTER (WHERE origin IN ('KJFK', 'KLGA', 'KEWR') OR destination IN ('KJFK', 'KLGA', 'KEWR')) AS hub_flights
  FROM ({flight_days})
  WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31'
  GROUP BY 1
)
SELECT date, flights, hub_flights, hub_flights / flights AS share FROM c
