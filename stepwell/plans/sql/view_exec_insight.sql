-- A row without progress keeps a selected channel in the comparison even if the filter leaves it nobody.
WITH merchants AS (
    SELECT ds, channel, steps_completed FROM (${view_merchants})
    UNION ALL SELECT filter_id, channel, NULL FROM (${view_channels})
)
SELECT ds AS filter_id, * EXCLUDE (ds) FROM (${contrast_of_merchants})
WHERE ds IN (SELECT ds FROM merchants WHERE steps_completed IS NOT NULL)
