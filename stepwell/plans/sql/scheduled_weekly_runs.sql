WITH merchants AS (${progress_per_run})
SELECT ds AS run_date, * EXCLUDE (ds) FROM (${analysis_of_merchants})
