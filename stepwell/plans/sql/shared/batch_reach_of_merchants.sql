-- Reach in tenths of a percent, halves to even.
SELECT *, (2000 * reached + n) // (2 * n) - ((2000 * reached + n) % (4 * n) = 2 * n)::INT AS tenths
FROM (
    SELECT ds, channel, step_order, step_key, step_label, count(*) AS n,
           count(*) FILTER (steps_completed >= step_order) AS reached
    FROM merchants, funnel_steps WHERE channel IS NOT NULL GROUP BY ALL
)
