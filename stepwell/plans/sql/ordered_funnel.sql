WITH RECURSIVE steps AS (${step_events}), passes AS (
    SELECT user_id, 1 AS step_order, min(event_ts) AS ts, min(event_ts) + INTERVAL 336 HOUR AS deadline
    FROM steps WHERE step_order = 1 GROUP BY user_id
    UNION ALL
    SELECT p.user_id, e.step_order, min(event_ts), deadline
    FROM passes p JOIN steps e ON e.user_id = p.user_id AND e.step_order = p.step_order + 1
    WHERE event_ts BETWEEN ts AND deadline GROUP BY p.user_id, e.step_order, deadline
), merchants AS (
    SELECT user_id, max(channel) AS channel, max(step_order) AS furthest FROM steps GROUP BY user_id
)
SELECT channel, step_order, step_key, count(ts) AS n_ordered, count(*) FILTER (furthest >= step_order) AS n_furthest
FROM merchants CROSS JOIN funnel_steps LEFT JOIN passes USING (user_id, step_order)
WHERE channel IS NOT NULL GROUP BY ALL
