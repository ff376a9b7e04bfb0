WITH merchants AS (${export_merchants})
SELECT week AS week_start, channel, coalesce(cell.n, 0) AS n, coalesce(k, 0) AS n_activated,
       tenths / 10 AS activation_rate
FROM (SELECT DISTINCT week FROM merchants WHERE week IS NOT NULL) CROSS JOIN (SELECT DISTINCT channel FROM merchants)
LEFT JOIN (${weeks_of_merchants}) cell USING (week, channel)
