WITH times AS (${merchant_step_times}), merchants AS (
    SELECT user_id, max(step_order) AS steps_completed, list(step_key) AS done, count(DISTINCT channel) AS n_channels
    FROM (${step_events}) GROUP BY user_id
), checked AS (
    SELECT user_id, steps_completed, [k FOR k IN all_keys[:steps_completed] IF k NOT IN done] AS missing_steps,
           user_id IN (SELECT user_id FROM times a JOIN times b USING (user_id)
                       WHERE a.step_order < b.step_order AND b.ts < a.ts) AS out_of_order,
           n_channels
    FROM merchants, (SELECT list(step_key ORDER BY step_order) AS all_keys FROM funnel_steps)
)
SELECT * FROM checked WHERE len(missing_steps) > 0 OR out_of_order OR n_channels > 1
