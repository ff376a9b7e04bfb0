SELECT * EXCLUDE (run_date) FROM (${scheduled_weekly_runs}) WHERE run_date = DATE '2026-03-23'
