WITH merchants AS (${export_merchants})
SELECT channel, n, activation_rate, worst_step, worst_drop, tier, confidence, median_days FROM (${cards_of_merchants})
