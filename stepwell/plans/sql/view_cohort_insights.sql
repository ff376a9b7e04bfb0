WITH emptied AS (SELECT * FROM (${view_channel_activation}) WHERE n = 0), merchants AS (${view_merchants})
SELECT ds AS filter_id, * EXCLUDE (ds) FROM (${cards_of_merchants})
UNION ALL
SELECT filter_id, channel, 0, 0, 'verify_email', 0, 'needs_validation', 'Low', NULL, 'Low', 'Low', 2, 40, 0, 0
FROM emptied
