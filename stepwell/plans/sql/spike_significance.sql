WITH merchants AS (${export_merchants})
SELECT channel, week AS week_start, n0 AS n_before, n1 AS n_after,
       (k1 / n1 - k0 / n0) / sqrt((k0 + k1) * (n0 + n1 - k0 - k1) / (n0 + n1) / n0 / n1) AS z_score,
       abs(z_score) >= 1.96 AS significant
FROM (${spikes_of_merchants})
