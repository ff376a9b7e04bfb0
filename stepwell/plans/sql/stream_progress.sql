WITH seen AS (SELECT 0 AS ds, * FROM (${step_events}))
SELECT * EXCLUDE (ds) FROM (${progress_of_seen})
