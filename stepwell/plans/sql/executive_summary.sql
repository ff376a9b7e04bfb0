WITH merchants AS (${export_merchants})
SELECT s.* EXCLUDE (ds), sentence AS insight FROM (${summary_of_merchants}) s JOIN (${contrast_of_merchants}) USING (ds)
