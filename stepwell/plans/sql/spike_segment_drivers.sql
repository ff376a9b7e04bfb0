WITH merchants AS (${export_merchants}), facts AS (
    SELECT channel, week, activated, 'device' AS dimension, device AS dim_value FROM merchants
    UNION ALL SELECT channel, week, activated, 'business_type', business_type FROM merchants
), segments AS (
    SELECT s.channel, s.week AS week_start, dimension, dim_value, n0, n1,
           count(*) FILTER (f.week = week0) AS n_before, count(*) FILTER (f.week = s.week) AS n_after,
           100 * avg((activated = 1)::INT) FILTER (f.week = week0) AS r0,
           100 * avg((activated = 1)::INT) FILTER (f.week = s.week) AS r1
    FROM (${spikes_of_merchants}) s JOIN facts f ON f.channel = s.channel AND f.week IN (s.week, week0) GROUP BY ALL
)
SELECT channel, week_start, dimension, dim_value, n_before, n_after,
       (n_after / n1 - n_before / n0) * (coalesce(r0, r1) + coalesce(r1, r0)) / 2 AS mix_points,
       coalesce(r1 - r0, 0) * (n_after / n1 + n_before / n0) / 2 AS rate_points
FROM segments
