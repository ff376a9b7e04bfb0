SELECT channel, step_key, count(*) AS n, list(hours ORDER BY hours)[ceil(count(*) / 2)::INT] AS median_hours,
       list(hours ORDER BY hours)[ceil(9 * count(*) / 10)::INT] AS p90_hours
FROM (
    WITH times AS (${merchant_step_times})
    SELECT b.channel, b.step_key, (epoch_us(b.ts) - epoch_us(a.ts)) / 3.6e9 AS hours
    FROM times a JOIN times b ON a.user_id = b.user_id AND b.step_order = a.step_order + 1
)
WHERE channel IS NOT NULL AND hours >= 0 GROUP BY channel, step_key
