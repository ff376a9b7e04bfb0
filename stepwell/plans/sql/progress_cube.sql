SELECT channel, week AS week_start, device, business_type, seller_type, steps_completed, activated, days_to_activate,
       count(*) AS cnt
FROM (${export_merchants}) GROUP BY ALL
