SELECT e.*, s.step_order, s.step_key
FROM onboarding_events e JOIN funnel_steps s USING (event_name)
