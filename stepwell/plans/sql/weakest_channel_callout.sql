SELECT channel, g.activation_rate, gap_to_company, gap_to_industry, worst_step, worst_drop,
       concat(printf('%s has the lowest activation, %.1f%%', channel, g.activation_rate),
              ' (' || nullif(concat_ws(', ',
                  printf('%.1f pts under the company average', nullif(gap_to_company, 0) + 1e-12),
                  printf('%.1f pts under the industry benchmark', nullif(gap_to_industry, 0))), '') || ')',
              printf('. It loses %.1f%% at %s', worst_drop, step_label), '; ' || lower(bullets[1]), '.') AS callout
FROM (${benchmark_gaps}) g JOIN (${cohort_insights}) USING (channel) JOIN (${evidence_bullets}) USING (channel)
JOIN funnel_steps ON step_key = worst_step
WHERE is_weakest
