-- Flights whose origin or destination is exactly one of the three hubs.
SELECT icao24, callsign, origin, destination, day FROM flight_list
WHERE origin IN ('KJFK', 'KLGA', 'KEWR') OR destination IN ('KJFK', 'KLGA', 'KEWR')
