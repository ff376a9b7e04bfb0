SELECT event_ts::DATE AS event_date, count(*) AS n_events, count(DISTINCT user_id) AS n_merchants,
       count(*) FILTER (step_order IS NULL) AS n_unmapped, count(*) FILTER (late) AS n_late,
       sum(deliveries - 1)::BIGINT AS n_duplicates
FROM (${first_deliveries}) LEFT JOIN funnel_steps USING (event_name) GROUP BY ALL
