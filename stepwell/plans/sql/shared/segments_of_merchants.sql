WITH segments AS (
    SELECT ds, channel, step_key, dimension, dim_value, count(*) AS at_risk,
           count(*) FILTER (steps_completed = step_order - 1) AS dropped
    FROM (UNPIVOT merchants ON device, business_type INTO NAME dimension VALUE dim_value)
    JOIN funnel_steps ON step_order > 1 AND steps_completed >= step_order - 1 GROUP BY ALL
), compared AS (
    SELECT s.*, o.drop_tenths, s.dropped * o.at_risk AS own, o.dropped * s.at_risk AS overall,
           s.at_risk * o.at_risk AS base
    FROM segments s JOIN (${drops_of_merchants}) o USING (ds, channel, step_key)
)
SELECT ds, channel, step_key, dimension, dim_value, at_risk, dropped,
       (2000 * dropped + at_risk) // (2 * at_risk) / 10 AS drop_rate, drop_tenths / 10 AS overall_rate,
       ((2000 * (own - overall + base) + base) // (2 * base) - 1000) / 10 AS delta_points,
       CASE WHEN overall > 0 AND 2 * own >= 3 * overall THEN 'abnormal'
            WHEN 50 * abs(own - overall) >= base THEN 'elevated' ELSE 'normal' END AS tier
FROM compared
