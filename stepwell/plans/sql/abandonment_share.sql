WITH steps AS (
    SELECT step_order, step_key, count(channel) AS abandoned, sum(count(channel)) OVER () AS total
    FROM funnel_steps LEFT JOIN merchant_export ON steps_completed = step_order - 1
    WHERE step_order > 1 GROUP BY step_order, step_key
)
SELECT step_order, step_key, abandoned,
       (CASE WHEN total = 0 THEN 0 ELSE (200 * abandoned + total) // (2 * total) END)::INT AS share_pct,
       row_number() OVER (ORDER BY abandoned DESC, step_order) = 1 AS is_top
FROM steps
