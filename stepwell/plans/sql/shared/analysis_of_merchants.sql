WITH falls AS (
    SELECT *, lag(tenths) OVER (PARTITION BY ds, channel ORDER BY step_order) - tenths AS fall
    FROM (${batch_reach_of_merchants})
), funnels AS (
    SELECT ds, channel, n, max(tenths) FILTER (step_order = 6) / 10 AS activation_rate,
           first(step_key ORDER BY fall DESC NULLS LAST, step_order) AS biggest_drop_step,
           max(fall) / 10 AS drop_percentage
    FROM falls GROUP BY ds, channel, n
), swings AS (
    SELECT ds, channel, stddev_samp(rate) > 0.25 * avg(rate) + 1e-9 AS volatile
    FROM (
        SELECT ds, channel, cohort_week, 100 * avg((activated = 1)::INT) AS rate
        FROM merchants WHERE cohort_week IS NOT NULL GROUP BY ALL
    ) GROUP BY ds, channel
), medians AS (
    SELECT ds, channel, median(days_to_activate::DOUBLE) AS days FROM merchants GROUP BY ALL
)
SELECT funnels.*,
       CASE WHEN n < 50 THEN 'needs_validation' WHEN volatile THEN 'hypothesis' ELSE 'observed' END AS evidence_tier,
       days AS median_days_to_activate
FROM funnels LEFT JOIN swings USING (ds, channel) JOIN medians USING (ds, channel)
