-- Per station, March-October 2020 entries as a share of March-October 2019, ranked by share (ties by name).
WITH s AS (
  SELECT station,
         CAST(SUM(CASE WHEN d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' THEN delta ELSE 0 END) AS BIGINT) AS entries2019,
         CAST(SUM(CASE WHEN d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31' THEN delta ELSE 0 END) AS BIGINT) AS entries2020
  FROM ({turnstile_deltas})
  WHERE (d BETWEEN DATE '2019-03-01' AND DATE '2019-10-31' OR d BETWEEN DATE '2020-03-01' AND DATE '2020-10-31')
    AND delta > 0 AND delta < 6000
  GROUP BY 1
), r AS (
  SELECT station, entries2019, entries2020,
         CASE WHEN entries2019 > 0 THEN entries2020 / entries2019 END AS share
  FROM s
)
SELECT ROW_NUMBER() OVER (ORDER BY share DESC NULLS LAST, station) AS rank, station, entries2019, entries2020, share
FROM r ORDER BY rank
