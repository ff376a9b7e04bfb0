WITH merchants AS (${export_merchants})
SELECT * EXCLUDE (ds) FROM (${segments_of_merchants})
