-- Daily increases against the change in the cumulative count.
SELECT date, positive, positive_increase, positive - LAG(positive) OVER (ORDER BY date) AS derived,
       (positive - LAG(positive) OVER (ORDER BY date)) = positive_increase AS consistent
FROM ({cases_parsed})
