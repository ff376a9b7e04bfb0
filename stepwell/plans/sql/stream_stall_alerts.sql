WITH arrivals AS (SELECT user_id, step_order, min(received_ts) AS ts FROM (${step_events}) GROUP BY ALL)
SELECT user_id, step_key AS dropped_at_step, ts AS stalled_since
FROM arrivals a JOIN funnel_steps s ON s.step_order = a.step_order + 1
WHERE ts + INTERVAL 168 HOUR < (SELECT max(received_ts) FROM onboarding_events)
  AND NOT EXISTS (SELECT 1 FROM arrivals b
                  WHERE b.user_id = a.user_id AND b.step_order > a.step_order AND b.ts <= a.ts + INTERVAL 168 HOUR)
