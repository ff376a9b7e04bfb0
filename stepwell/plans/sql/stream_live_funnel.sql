WITH merchants AS (SELECT 0 AS ds, * FROM (${stream_progress}))
SELECT channel, step_order, step_key, n, reached, (2000 * reached + n) // (2 * n) / 10 AS pct
FROM (${batch_reach_of_merchants})
