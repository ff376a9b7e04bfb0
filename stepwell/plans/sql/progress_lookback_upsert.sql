WITH seen AS (
    SELECT 0 AS ds, * FROM (${step_events})
    WHERE event_ts >= TIMESTAMP '2026-01-26' AND received_ts < TIMESTAMP '2026-03-23 08:00:00')
SELECT * EXCLUDE (ds) FROM (${progress_of_seen})
