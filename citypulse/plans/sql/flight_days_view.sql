-- Flights with their flight date.
SELECT CAST(TRY_STRPTIME(LEFT(day, 10), '%Y-%m-%d') AS DATE) AS d, * FROM flight_list
