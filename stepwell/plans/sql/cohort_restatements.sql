WITH reported AS (
    SELECT ds AS run_date, cohort_week, count(*) AS n, count(*) FILTER (activated = 1) AS n_activated
    FROM (${progress_per_run}) GROUP BY ALL
)
SELECT b.*, b.n - a.n AS n_change, b.n_activated - a.n_activated AS activated_change
FROM reported b LEFT JOIN reported a ON a.cohort_week = b.cohort_week AND a.run_date + 7 = b.run_date
