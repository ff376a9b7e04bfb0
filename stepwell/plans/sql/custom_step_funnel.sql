WITH steps(step_order, step_key) AS (VALUES (1, 'signup'), (2, 'view'), (3, 'click'), (4, 'purchase')), visits AS (
    SELECT c_mktsegment AS cohort, user_id, ts::DATE AS day, max(step_order) AS progress
    FROM events JOIN steps ON step_key = event_type JOIN customer ON c_custkey = user_id
    WHERE ts IS NOT NULL AND c_mktsegment IS NOT NULL GROUP BY ALL
)
SELECT cohort, step_order, step_key, count(*) AS n, count(*) FILTER (progress >= step_order) AS reached,
       (2000 * reached + n) // (2 * n) / 10 AS pct
FROM visits, steps GROUP BY cohort, step_order, step_key
