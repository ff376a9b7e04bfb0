-- Progress per data set and merchant, from the step events in the relation `seen`.
SELECT p.* EXCLUDE (days), s.step_key AS dropped_at_step, (steps_completed = 6)::INT AS activated,
       days::INT AS days_to_activate
FROM (
    SELECT ds, user_id, max(channel) AS channel, max(business_type) AS business_type,
           max(seller_type) AS seller_type, max(device) AS device,
           date_trunc('week', min(event_ts))::DATE AS cohort_week, max(step_order) AS steps_completed,
           max(event_ts::DATE) FILTER (step_order = 6) - min(event_ts::DATE) FILTER (step_order = 1) AS days
    FROM seen GROUP BY ds, user_id
) p LEFT JOIN funnel_steps s ON s.step_order = p.steps_completed + 1
