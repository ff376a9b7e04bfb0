-- Each merchant's earliest time of every step that it has, beside its channel.
SELECT user_id, step_order, step_key, min(event_ts) AS ts, max(max(channel)) OVER (PARTITION BY user_id) AS channel
FROM (${step_events}) GROUP BY user_id, step_order, step_key
