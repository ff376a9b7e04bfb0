SELECT date_trunc('week', event_ts)::DATE AS week_start, event_name, channel,
       count(*) FILTER (NOT late) AS n_events, count(*) FILTER (late) AS n_late
FROM (${first_deliveries}) GROUP BY ALL
