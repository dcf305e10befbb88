-- Per 2020 flight day: counts of both years and cumulative cases, by case count then date.
SELECT date, current AS count2020, baseline AS count2019, positive FROM ({flights_pair}) WHERE current IS NOT NULL
ORDER BY positive, date
