WITH changes AS (
    SELECT DISTINCT try_cast(week_key AS DATE) AS week_start FROM week_annotations
    WHERE label_text != '' AND week_start::VARCHAR = week_key AND isodow(week_start) = 1
), counted AS (
    SELECT week_start, channel, step_key,
           count(*) FILTER (cohort_week < week_start) AS r0, count(*) FILTER (cohort_week >= week_start) AS r1,
           count(*) FILTER (cohort_week < week_start AND steps_completed = step_order - 1) AS d0,
           count(*) FILTER (cohort_week >= week_start AND steps_completed = step_order - 1) AS d1
    FROM merchant_export, changes, funnel_steps
    WHERE channel IS NOT NULL AND cohort_week - week_start BETWEEN -42 AND 41
      AND step_order > 1 AND steps_completed >= step_order - 1
    GROUP BY ALL
)
SELECT week_start, channel, step_key, r0 AS at_risk_before, r1 AS at_risk_after,
       100 * d0 / r0 AS drop_before, 100 * d1 / r1 AS drop_after,
       100 * (sum(d0) OVER step - d0) / nullif(sum(r0) OVER step - r0, 0) AS others_before,
       100 * (sum(d1) OVER step - d1) / nullif(sum(r1) OVER step - r1, 0) AS others_after,
       d0 > 0 AND 100 * d1 * r0 <= 85 * d0 * r1 AS target_met
FROM counted WINDOW step AS (PARTITION BY week_start, step_key) QUALIFY r0 > 0 AND r1 > 0
