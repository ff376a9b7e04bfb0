WITH merchants AS MATERIALIZED (${progress_per_run}), prompts AS (
    SELECT ds, channel, n, evidence_tier, reach
    FROM (${analysis_of_merchants})
    JOIN (SELECT ds, channel, list(tenths ORDER BY step_order) AS reach FROM (${batch_reach_of_merchants}) GROUP BY ALL)
    USING (ds, channel)
), calls AS (
    SELECT p.*, CASE WHEN reply_text IS NOT NULL THEN reply_id END AS answer
    FROM prompts p LEFT JOIN model_replies r ON r.channel = p.channel AND replied_ts < ds + INTERVAL 8 HOUR
    QUALIFY row_number() OVER (PARTITION BY ds, p.channel ORDER BY replied_ts DESC, reply_id DESC) = 1
), answered AS (
    SELECT *, min(ds) FILTER (answer IS NOT NULL) OVER so_far AS answered_on,
           first_value(answer IGNORE NULLS) OVER so_far AS reply_id
    FROM calls WINDOW so_far AS (PARTITION BY channel, n, evidence_tier, reach ORDER BY ds)
)
SELECT ds AS run_date, channel, n, evidence_tier,
       CASE WHEN answered_on = ds THEN 'generated' WHEN answered_on < ds THEN 'cached' ELSE 'failed' END AS outcome,
       reply_id, why, fix, metric
FROM answered LEFT JOIN (${reply_parse}) USING (reply_id)
