WITH merchants AS (${export_merchants})
SELECT channel, step_order, step_key, step_label, n, reached, (2000 * reached + n) // (2 * n) / 10 AS pct,
       tenths / 10 AS pct_batch
FROM (${batch_reach_of_merchants})
