WITH merchants AS (${export_merchants}), shortfalls AS (
    SELECT scenario_id, channel, n, coalesce(order_value, 350) AS money,
           coalesce(target_pct, 40) * n - 100 * k AS points
    FROM (${channels_of_merchants}), assumption_sets
)
SELECT scenario_id, channel, (20 * greatest(points, 0) + n) // (2 * n) / 10 AS potential_lift,
       (greatest(points, 0) + 50) // 100 AS expected_merchants, expected_merchants * money AS expected_gmv,
       ((greatest(sum(points) OVER (PARTITION BY scenario_id), 0) + 50) // 100)::BIGINT AS headline_merchants,
       headline_merchants * money AS headline_gmv
FROM shortfalls
