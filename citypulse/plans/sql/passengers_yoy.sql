-- Mean passengers of both years, long form.
WITH a AS ({taxi_pair})
SELECT date, '2020 average passengers number' AS type, c_a AS number FROM a
UNION ALL SELECT date, '2019 average passengers number', b_a FROM a
