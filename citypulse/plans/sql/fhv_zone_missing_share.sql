-- Share of for-hire trips without a pickup zone per date, March to June 2020.
SELECT d AS pickup_date, COUNT(*) AS trips, COUNT(*) FILTER (WHERE pu_location_id IS NULL) AS missing,
       COUNT(*) FILTER (WHERE pu_location_id IS NULL) / COUNT(*) AS share
FROM ({fhv_days}) WHERE d BETWEEN DATE '2020-03-01' AND DATE '2020-06-30' GROUP BY 1
