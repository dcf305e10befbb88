-- Each case row's date text and the date it names.
SELECT date AS date_text,
       CAST(COALESCE(TRY_STRPTIME(date, '%Y%m%d'), TRY_STRPTIME(date, '%Y-%m-%d'), TRY_STRPTIME(date, '%m/%d/%Y')) AS DATE) AS case_date,
       positive
FROM case_counts
