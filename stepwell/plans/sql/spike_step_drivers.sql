WITH merchants AS (${export_merchants}), drops AS (
    SELECT channel, week, step_order, step_key, count(*) FILTER (steps_completed = step_order - 1) AS dropped,
           greatest(count(*) FILTER (steps_completed >= step_order - 1), 1) AS at_risk
    FROM merchants, funnel_steps GROUP BY ALL
)
SELECT s.channel, s.week AS week_start, direction, a.step_key AS driver_step,
       100 * a.dropped / a.at_risk AS drop_before, 100 * b.dropped / b.at_risk AS drop_after,
       100 * (b.dropped * a.at_risk - a.dropped * b.at_risk) / (a.at_risk * b.at_risk) AS change_points
FROM (${spikes_of_merchants}) s
JOIN drops a ON a.channel = s.channel AND a.week = s.week0
JOIN drops b ON b.channel = s.channel AND b.week = s.week AND b.step_order = a.step_order
QUALIFY row_number() OVER (PARTITION BY s.channel, s.week ORDER BY sign(t1 - t0) * change_points, a.step_order) = 1
