SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries, received_ts > event_ts + INTERVAL 24 HOUR AS late
FROM onboarding_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
