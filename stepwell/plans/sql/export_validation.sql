WITH checked AS (
    SELECT user_id, channel IS NULL OR channel = '' AS no_channel, cohort_week IS NULL AS no_week,
           count(*) OVER (PARTITION BY user_id) > 1 AS repeated_user,
           steps_completed < 0 OR steps_completed > 6 AS steps_out_of_range,
           CASE WHEN steps_completed = 6 THEN activated != 1 ELSE activated != 0 END AS flag_mismatch,
           dropped_at_step IS DISTINCT FROM step_key AS drop_step_mismatch,
           days_to_activate < 0 OR (days_to_activate IS NOT NULL AND activated != 1) AS bad_days
    FROM merchant_export LEFT JOIN funnel_steps ON step_order - 1 = steps_completed
)
SELECT user_id, check_name, count(*) AS failing_rows
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (user_id)) INTO NAME check_name VALUE fails) WHERE fails GROUP BY ALL
