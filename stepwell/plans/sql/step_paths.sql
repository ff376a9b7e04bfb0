SELECT channel, step_path, count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share_pct
FROM (
    SELECT user_id, channel, string_agg(step_key, '>' ORDER BY ts, step_order) AS step_path
    FROM (${merchant_step_times}) WHERE channel IS NOT NULL GROUP BY ALL
) GROUP BY channel, step_path
