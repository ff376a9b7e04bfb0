WITH merchants AS (${export_merchants}), cards AS (${cards_of_merchants})
SELECT channel,
       printf('%s activation %s %.1f pts in %s', channel, CASE WHEN t1 < t0 THEN 'dropped' ELSE 'rose' END,
              abs(t1 - t0) / 10, week::VARCHAR) AS message,
       CASE WHEN t1 < t0 THEN 'critical' ELSE 'info' END AS alert_type, week AS week_start, NULL AS step_key
FROM (${spikes_of_merchants})
UNION ALL
SELECT channel, printf('%s needs more data before its explanation can be trusted (n=%d)', channel, n),
       'warning', NULL, worst_step
FROM cards WHERE n < 50
UNION ALL
SELECT channel, printf('%s is %.1f pts below the industry benchmark', channel, 35 - activation_rate),
       'warning', NULL, worst_step
FROM cards WHERE activation_rate < 30
