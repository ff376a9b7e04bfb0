WITH merchants AS (
    SELECT user_id, bool_or(step_order = 6) AS launched, max(channel) AS "greatest",
           first(channel ORDER BY event_ts, channel DESC) FILTER (channel IS NOT NULL) AS first_touch,
           first(channel ORDER BY event_ts DESC, channel DESC) FILTER (channel IS NOT NULL) AS last_touch
    FROM (${step_events}) GROUP BY user_id
)
SELECT attribution, channel, count(*) AS n, count(*) FILTER (launched) AS n_activated
FROM (UNPIVOT merchants ON "greatest", first_touch, last_touch INTO NAME attribution VALUE channel) GROUP BY ALL
