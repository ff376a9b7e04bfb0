WITH emptied AS (
    SELECT filter_id, count(*) FILTER (n = 0) AS channels FROM (${view_channel_activation}) GROUP BY filter_id
), summaries AS (
    WITH merchants AS (${view_merchants}) SELECT ds AS filter_id, * EXCLUDE (ds) FROM (${summary_of_merchants})
)
SELECT s.* REPLACE (k.wow_delta AS wow_delta, needs_investigation + emptied.channels AS needs_investigation),
       sentence AS insight
FROM summaries s JOIN emptied USING (filter_id) JOIN (${view_kpis}) k USING (filter_id)
JOIN (${view_exec_insight}) USING (filter_id)
