SELECT ds AS run_date, * EXCLUDE (ds) FROM (${progress_per_run})
