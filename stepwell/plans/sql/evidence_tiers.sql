WITH merchants AS (${export_merchants}), as_stored AS (
    SELECT channel, stddev_samp(rate) / nullif(avg(rate), 0) AS cv
    FROM (
        SELECT channel, cohort_week, avg((activated = 1)::INT) AS rate
        FROM merchants WHERE week IS NOT NULL GROUP BY ALL
    ) GROUP BY channel
), by_monday AS (
    SELECT channel, stddev_pop(tenths) / nullif(avg(tenths), 0) AS cv FROM (${weeks_of_merchants}) GROUP BY channel
)
SELECT channel, a.n, coalesce(as_stored.cv, 0) AS cv_batch, coalesce(by_monday.cv, 1) AS cv_dashboard,
       a.evidence_tier AS tier_batch, c.tier AS tier_dashboard
FROM (${analysis_of_merchants}) a JOIN (${cards_of_merchants}) c USING (channel)
LEFT JOIN as_stored USING (channel) LEFT JOIN by_monday USING (channel)
