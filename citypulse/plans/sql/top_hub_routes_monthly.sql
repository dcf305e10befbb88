-- Ten busiest routes out of the hubs per month of March to October 2019 and 2020.
WITH r AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, origin, destination, COUNT(*) AS flights
  FROM ({flight_days})
  WHERE (d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31')
    AND origin IN ('KJFK', 'KLGA', 'KEWR') AND destination IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, origin, destination, flights FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY flights DESC, origin, destination) AS rank FROM r)
WHERE rank <= 10
