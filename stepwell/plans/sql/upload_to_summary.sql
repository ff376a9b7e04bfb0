WITH merchants AS (${upload_merchants})
SELECT ds AS upload_id, * EXCLUDE (ds) FROM (${summary_of_merchants})
