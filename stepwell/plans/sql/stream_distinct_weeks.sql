WITH deliveries AS (
    SELECT *, date_trunc('week', event_ts)::DATE AS week_start, received_ts > event_ts + INTERVAL 24 HOUR AS late,
           event_ts > received_ts + INTERVAL 1 HOUR AS ahead, NOT late AND NOT ahead AS timely
    FROM onboarding_events
)
SELECT week_start, event_name, channel, count(DISTINCT (event_id, event_ts)) FILTER (timely) AS n_events,
       count(*) FILTER (timely) - n_events AS n_repeats, count(*) FILTER (late) AS n_late,
       count(*) FILTER (ahead) AS n_ahead
FROM deliveries
WHERE week_start + INTERVAL '7 days 25 hours 1 second' <= (SELECT max(event_ts) FROM deliveries WHERE timely)
GROUP BY week_start, event_name, channel
