-- Taxi trips of both years and cumulative cases, long form.
WITH a AS ({taxi_pair})
SELECT date, '2020 order number' AS type, c_n AS number FROM a
UNION ALL SELECT date, '2019 order number', b_n FROM a
UNION ALL SELECT date, 'confirmed cases number', positive FROM a
