-- 2020 and 2019 daily hub flights paired by month and day.
SELECT date, current, baseline, positive FROM ({flights_pair})
