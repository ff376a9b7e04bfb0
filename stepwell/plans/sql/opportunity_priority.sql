WITH merchants AS (${export_merchants})
SELECT channel, worst_step, impact, effort_tier, priority, potential_lift, expected_merchants, expected_gmv,
       row_number() OVER (ORDER BY priority DESC, channel) AS rank_no
FROM (${cards_of_merchants})
