WITH merchants AS (${export_merchants}), raised AS (
    SELECT scenario_id, channel, direction AS kind FROM (${moves_of_merchants}), assumption_sets
    WHERE 100 * abs(t1 - t0) > coalesce(spike_pct, 35) * t0
    UNION ALL
    SELECT scenario_id, channel, 'below' FROM (${channels_of_merchants}), assumption_sets
    WHERE tenths < 10 * (coalesce(industry_pct, 35)::BIGINT - 5)
)
SELECT scenario_id, count(*) FILTER (kind = 'drop') AS n_drops, count(*) FILTER (kind = 'rise') AS n_rises,
       count(*) FILTER (kind = 'below') AS n_below_industry, count(DISTINCT channel) AS n_channels_alerted
FROM assumption_sets LEFT JOIN raised USING (scenario_id) GROUP BY scenario_id
