SELECT upload_id, line_no, channel, business_type, seller_type, device, week_key,
       least(greatest(raw_steps, 0), 6)::INT AS steps_completed, step_key AS dropped_at_step,
       coalesce(flag, raw_steps >= 6) AS activated, days AS days_to_activate
FROM (${upload_verdicts}) LEFT JOIN (${upload_week_buckets}) USING (week_text)
LEFT JOIN funnel_steps ON step_order = raw_steps + 1
WHERE reason IS NULL
