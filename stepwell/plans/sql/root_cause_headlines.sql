SELECT channel, step_key, dimension, dim_value, drop_rate, overall_rate,
       CASE WHEN overall_rate > 0 THEN (200 * drop_rate + 10 * overall_rate)::INT // (20 * overall_rate)::INT / 10 END
           AS multiple,
       printf('%s users are abandoning %s at %.1fx the normal rate.', dim_value, step_label, multiple) AS headline
FROM (${contributing_segments}) JOIN funnel_steps USING (step_key) WHERE tier = 'abnormal'
QUALIFY row_number() OVER (PARTITION BY channel, step_key ORDER BY drop_rate DESC, dimension DESC, dim_value) = 1
