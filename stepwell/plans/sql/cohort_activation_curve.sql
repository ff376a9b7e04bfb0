WITH steps AS (SELECT * FROM (${step_events}) WHERE event_ts < TIMESTAMP '2026-03-23'), merchants AS (
    SELECT s.user_id, ts::DATE AS signup, min(e.event_ts)::DATE - ts::DATE AS launch_age
    FROM (SELECT user_id, min(event_ts) AS ts FROM steps WHERE step_order = 1 GROUP BY user_id) s
    LEFT JOIN steps e ON e.user_id = s.user_id AND e.step_order = 6 AND e.event_ts >= ts GROUP BY s.user_id, ts
)
SELECT date_trunc('week', signup)::DATE AS signup_week, age::INT AS age_days, count(*) AS n_observed,
       count(*) FILTER (launch_age <= age) AS n_launched, 100 * n_launched / n_observed AS launched_pct
FROM merchants, range(29) ages(age) WHERE signup + age::INT < DATE '2026-03-23' GROUP BY signup_week, age
