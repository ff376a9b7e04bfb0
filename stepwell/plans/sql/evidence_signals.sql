SELECT *, count(*) FILTER (passed) OVER (PARTITION BY channel)::INT AS signal_count
FROM (
    SELECT channel, signal_no, signal_label, least_value::DOUBLE AS threshold,
           [n, device_pct, first_time_pct, business_type_pct, ratio][signal_no] AS actual,
           coalesce(actual >= threshold - 1e-12, false) AS passed
    FROM (${evidence_figures}),
         (VALUES (1, 'Sample Size', 50), (2, 'Device Concentration', 60), (3, 'First-time Sellers', 55),
                 (4, 'Business Type Concentration', 40), (5, 'Worst-Step Drop', 1.3))
         s(signal_no, signal_label, least_value)
)
