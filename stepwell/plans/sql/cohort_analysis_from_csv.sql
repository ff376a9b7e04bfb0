WITH merchants AS (SELECT 0 AS ds, * FROM merchant_export WHERE channel != '')
SELECT * EXCLUDE (ds) FROM (${analysis_of_merchants})
