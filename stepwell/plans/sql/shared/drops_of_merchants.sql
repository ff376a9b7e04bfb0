SELECT *,
       row_number() OVER (PARTITION BY ds, channel ORDER BY step_order = 1, drop_pct DESC, step_order) = 1 AS is_worst
FROM (
    SELECT ds, channel, step_order, step_key, step_label, effort,
           count(*) FILTER (steps_completed >= step_order - 1) AS at_risk,
           count(*) FILTER (steps_completed = step_order - 1) AS dropped,
           CASE WHEN at_risk = 0 THEN 0 ELSE 100 * dropped / at_risk END AS drop_pct,
           CASE WHEN at_risk = 0 THEN 0 ELSE (2000 * dropped + at_risk) // (2 * at_risk) END AS drop_tenths
    FROM merchants, funnel_steps GROUP BY ds, channel, step_order, step_key, step_label, effort
)
