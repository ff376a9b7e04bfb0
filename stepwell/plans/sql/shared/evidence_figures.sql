SELECT c.*, step_label, CASE WHEN mean_drop_pct = 0 THEN 1 ELSE drop_pct / mean_drop_pct END AS ratio
FROM (${cohort_concentration}) c JOIN (${step_drop_rates}) USING (channel) JOIN funnel_steps USING (step_order)
WHERE is_worst
