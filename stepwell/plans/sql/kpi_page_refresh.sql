WITH cohorts AS (${cohort_analysis_from_csv}), merchants AS (SELECT * FROM merchant_export WHERE channel != '')
SELECT count(*) AS total_merchants, 100 * avg((activated = 1)::INT) AS activation_rate,
       median(days_to_activate::DOUBLE) AS median_days,
       (SELECT first(channel ORDER BY activation_rate, channel) FROM cohorts) AS worst_channel,
       (SELECT count(*) FROM cohorts WHERE evidence_tier != 'observed') AS cohorts_needing_validation,
       (SELECT count(*) FROM cohorts WHERE channel IN (SELECT channel FROM model_replies WHERE reply_text IS NOT NULL))
           AS cohorts_explained,
       (SELECT count(*) FROM (${batch_spikes_of_merchants})) AS spikes
FROM merchant_export
