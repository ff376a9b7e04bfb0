WITH swings AS (
    SELECT ds, channel, sum(tenths) > 0
           AND 16 * count(*) * sum(tenths * tenths) <= 17 * sum(tenths) * sum(tenths) AS steady
    FROM (${weeks_of_merchants}) GROUP BY ds, channel
), medians AS (
    SELECT ds, channel,
           list(days_to_activate ORDER BY days_to_activate)[count(days_to_activate) // 2 + 1] AS median_days
    FROM merchants GROUP BY ds, channel
)
SELECT ds, channel, n, tenths / 10 AS activation_rate, step_key AS worst_step, drop_tenths / 10 AS worst_drop,
       CASE WHEN n < 50 THEN 'needs_validation' WHEN steady THEN 'observed' ELSE 'hypothesis' END AS tier,
       CASE WHEN n < 50 THEN 'Low' WHEN steady THEN 'High' ELSE 'Medium' END AS confidence,
       median_days,
       CASE WHEN drop_pct >= 25 THEN 'High' WHEN drop_pct >= 15 THEN 'Medium' ELSE 'Low' END AS impact,
       ['Low', 'Medium', 'High'][coalesce(effort, 2)] AS effort_tier,
       (CASE impact WHEN 'High' THEN [5, 4, 3] WHEN 'Medium' THEN [4, 3, 2] ELSE [2, 1, 1] END)[coalesce(effort, 2)]
           AS priority,
       (20 * greatest(40 * n - 100 * k, 0) + n) // (2 * n) / 10 AS potential_lift,
       (greatest(40 * n - 100 * k, 0) + 50) // 100 AS expected_merchants,
       350 * expected_merchants AS expected_gmv
FROM (${channels_of_merchants}) JOIN (${drops_of_merchants}) USING (ds, channel)
JOIN medians USING (ds, channel) LEFT JOIN swings USING (ds, channel)
WHERE is_worst
