WITH merchants AS (${view_merchants})
SELECT filter_id, v.channel, coalesce(c.n, 0) AS n, coalesce(k, 0) AS n_activated,
       coalesce(100 * k / c.n, 0) AS activation_rate
FROM (${view_channels}) v LEFT JOIN (${channels_of_merchants}) c ON c.ds = filter_id AND c.channel = v.channel
