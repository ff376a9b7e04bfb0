WITH merchants AS (SELECT 0 AS ds, * FROM (${progress_extract}))
SELECT * EXCLUDE (ds) FROM (${analysis_of_merchants})
