WITH spike_lists AS (
    WITH merchants AS (${progress_extract})
    SELECT channel, list(cohort_week ORDER BY cohort_week) AS weeks FROM (${batch_spikes_of_merchants}) GROUP BY channel
)
SELECT channel,
       CASE evidence_tier WHEN 'observed' THEN '✅ Observed pattern' WHEN 'hypothesis' THEN '🟡 AI hypothesis'
                          ELSE '🔴 Needs validation' END AS tier_label,
       activation_rate, biggest_drop_step, drop_percentage, coalesce(e.fix, 'N/A') AS fix,
       coalesce(weeks, []) AS spike_weeks
FROM (${cohort_analysis_from_events}) LEFT JOIN (${explanation_store_upsert}) e USING (channel)
LEFT JOIN spike_lists USING (channel)
