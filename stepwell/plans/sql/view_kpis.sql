WITH channels AS (
    SELECT filter_id AS ds, count(*) AS active, first(channel ORDER BY activation_rate, channel) AS worst_channel,
           min(activation_rate) AS worst_rate
    FROM (${view_channel_activation}) GROUP BY filter_id
), merchants AS (${view_merchants}), totals AS (
    SELECT ds, count(*) AS n, count(*) FILTER (activated = 1) AS n_activated,
           list(days_to_activate ORDER BY days_to_activate)[count(days_to_activate) // 2 + 1] AS median_days
    FROM merchants GROUP BY ds
)
SELECT ds AS filter_id, n, n_activated, 100 * n_activated / n AS activation_rate, worst_channel, worst_rate,
       median_days, move / active AS wow_delta,
       (greatest(4 * n - 10 * n_activated, 0) + 5) // 10 AS opportunity_merchants,
       350 * opportunity_merchants AS opportunity_gmv
FROM totals JOIN channels USING (ds) LEFT JOIN (${last_move_of_merchants}) USING (ds)
