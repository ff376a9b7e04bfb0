WITH merchants AS (${export_merchants})
SELECT channel, step_order, step_key, at_risk, dropped, drop_pct,
       coalesce(avg(drop_pct) FILTER (at_risk > 0) OVER (PARTITION BY step_order), 0) AS mean_drop_pct, is_worst
FROM (${drops_of_merchants})
