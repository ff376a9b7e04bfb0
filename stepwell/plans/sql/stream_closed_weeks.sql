SELECT date_trunc('week', received_ts)::DATE AS week_start, event_name, channel, count(*) AS n_deliveries,
       count(*) FILTER (received_ts > event_ts + INTERVAL 24 HOUR) AS n_late
FROM onboarding_events
WHERE week_start + INTERVAL 8 DAY <= (SELECT max(received_ts) FROM onboarding_events) GROUP BY ALL
