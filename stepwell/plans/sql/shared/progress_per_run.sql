WITH seen AS (
    SELECT run_date::DATE AS ds, e.*
    FROM generate_series(TIMESTAMP '2025-12-29', TIMESTAMP '2026-03-23', INTERVAL 7 DAY) r(run_date)
    JOIN (${step_events}) e ON received_ts < run_date + INTERVAL 8 HOUR AND event_ts >= run_date - INTERVAL 56 DAY
)
${progress_of_seen}
