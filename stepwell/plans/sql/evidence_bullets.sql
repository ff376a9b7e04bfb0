SELECT channel, [bullet FOR bullet IN [
    CASE WHEN device_pct >= 60 THEN device_pct || '% of ' || channel || ' traffic is ' || top_device END,
    CASE WHEN first_time_pct >= 55 THEN first_time_pct || '% are first-time sellers' END,
    CASE WHEN business_type_pct >= 40 THEN
        business_type_pct || '% of ' || channel || ' merchants are ' || top_business_type END,
    CASE WHEN ratio >= 1.3 - 1e-12 THEN
        printf('%s''s drop at %s is %.1fx the cross-channel average', channel, step_label, ratio + 1e-12) END
] IF bullet IS NOT NULL] AS bullets
FROM (${evidence_figures})
