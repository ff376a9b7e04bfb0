WITH merchants AS (${upload_merchants})
SELECT ds AS upload_id, channel, n, activation_rate, worst_step, worst_drop, tier, median_days, priority, expected_gmv
FROM (${cards_of_merchants})
