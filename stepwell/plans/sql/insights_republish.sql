WITH earlier AS (SELECT * EXCLUDE (run_date) FROM (${scheduled_weekly_runs}) WHERE run_date = DATE '2026-03-16'),
later AS (${insights_publish}), unchanged AS (SELECT * FROM earlier INTERSECT SELECT * FROM later)
SELECT channel, later.* EXCLUDE (channel), earlier.activation_rate AS previous_rate,
       earlier.biggest_drop_step AS previous_step, earlier.evidence_tier AS previous_tier,
       CASE WHEN earlier.n IS NULL THEN 'new' WHEN later.n IS NULL THEN 'gone'
            WHEN channel IN (SELECT channel FROM unchanged) THEN 'same' ELSE 'changed' END AS change_kind
FROM later FULL JOIN earlier USING (channel)
