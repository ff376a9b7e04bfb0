WITH offered AS MATERIALIZED (
    SELECT concat(workspace_id, '/', filter_id) AS ds, workspace_id, filter_id, m.* EXCLUDE (ds),
           (business_types IS NULL OR business_type IS NULL OR list_contains(business_types, business_type))
           AND (devices IS NULL OR device IS NULL OR list_contains(devices, device))
           AND (seller_types IS NULL OR seller_type IS NULL OR list_contains(seller_types, seller_type)) AS shown
    FROM (${upload_merchants}) m JOIN (${upload_replace_dataset}) ON upload_id = current_upload_id, saved_filters
    WHERE NOT list_contains([len(channels), len(business_types), len(devices), len(seller_types)], 0)
      AND (channels IS NULL OR list_contains(channels, channel))
), merchants AS (SELECT * FROM offered WHERE shown),
drops AS (${drops_of_merchants}),
means AS (SELECT ds, step_key AS step, avg(drop_pct) FILTER (at_risk > 0) AS mean_drop FROM drops GROUP BY ALL),
spikes AS (SELECT ds, channel, count(*) AS found FROM (${spikes_of_merchants}) GROUP BY ALL),
cards AS (
    SELECT *, coalesce(worst_step, 'verify_email') AS step
    FROM (SELECT DISTINCT ds, workspace_id, filter_id, upload_id, channel FROM offered)
    LEFT JOIN (${cards_of_merchants}) USING (ds, channel) LEFT JOIN spikes USING (ds, channel)
    LEFT JOIN (SELECT ds, channel, drop_pct FROM drops WHERE is_worst) USING (ds, channel)
)
SELECT workspace_id, filter_id, channel, upload_id, coalesce(n, 0) AS n,
       coalesce(activation_rate, 0) AS activation_rate, step AS worst_step, coalesce(worst_drop, 0) AS worst_drop,
       coalesce(tier, 'needs_validation') AS tier, median_days, coalesce(priority, 2) AS priority,
       coalesce(expected_gmv, 0) AS expected_gmv,
       CASE WHEN mean_drop > 0 THEN coalesce(drop_pct, 0) / mean_drop ELSE 1 END AS drop_ratio,
       coalesce(found, 0) AS n_spikes
FROM cards LEFT JOIN means USING (ds, step)
