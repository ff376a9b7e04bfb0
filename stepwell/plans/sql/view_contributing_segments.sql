WITH merchants AS (${view_merchants})
SELECT ds AS filter_id, * EXCLUDE (ds) FROM (${segments_of_merchants})
