WITH totals AS (
    SELECT ds, count(*) AS n, count(*) FILTER (activated = 1) AS k, count(DISTINCT channel) AS channels,
           count(*) FILTER (steps_completed BETWEEN 1 AND 5) AS lost
    FROM merchants GROUP BY ds
), tops AS (
    SELECT ds, step_key, count(*) FILTER (steps_completed = step_order - 1) AS lost_there
    FROM merchants, funnel_steps WHERE step_order > 1 GROUP BY ds, step_key, step_order
    QUALIFY row_number() OVER (PARTITION BY ds ORDER BY lost_there DESC, step_order) = 1
), findings AS (
    SELECT ds, count(*) AS found
    FROM (
        SELECT ds FROM (${cards_of_merchants}) WHERE tier != 'observed'
        UNION ALL SELECT ds FROM (${spikes_of_merchants})
    ) GROUP BY ds
)
SELECT ds, n, 100 * k / n AS activation_rate, move / channels AS wow_delta, step_key AS top_abandon_step,
       (CASE WHEN lost = 0 THEN 0 ELSE (200 * lost_there + lost) // (2 * lost) END)::INT AS top_abandon_pct,
       (greatest(4 * n - 10 * k, 0) + 5) // 10 AS opportunity_merchants, 350 * opportunity_merchants AS opportunity_gmv,
       coalesce(found, 0) AS needs_investigation
FROM totals JOIN tops USING (ds) LEFT JOIN findings USING (ds) LEFT JOIN (${last_move_of_merchants}) USING (ds)
