WITH typed AS (
    SELECT f.*, s.step_order - 1 AS before_drop,
           CASE WHEN lower(activated_text) IN ('1', 'true', 'yes', 'y', 'activated') THEN true
                WHEN lower(activated_text) IN ('0', 'false', 'no', 'n') THEN false END AS flag,
           [CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
            FOR text IN [steps_text, days_text]] AS numbers
    FROM (${upload_fields}) f CROSS JOIN (${white_space})
    LEFT JOIN funnel_steps s ON s.step_key = regexp_replace(lower(dropped_text), '[' || blanks || ']+', '_', 'g')
)
SELECT *, numbers[2] AS days,
       CASE WHEN steps_text IS NOT NULL THEN floor(numbers[1]) ELSE coalesce(before_drop, CASE WHEN flag THEN 6 END) END
           AS raw_steps,
       CASE WHEN channel IS NULL THEN 'no_channel' WHEN raw_steps IS NOT NULL THEN NULL
            WHEN steps_text IS NOT NULL THEN 'bad_steps' ELSE 'no_progress' END AS reason
FROM typed
