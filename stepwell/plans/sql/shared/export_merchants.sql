SELECT 0 AS ds, *, date_trunc('week', cohort_week)::DATE AS week FROM merchant_export WHERE channel IS NOT NULL
