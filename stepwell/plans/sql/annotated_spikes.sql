WITH merchants AS (${export_merchants})
SELECT channel, week AS week_start, t0 / 10 AS from_rate, t1 / 10 AS to_rate, direction,
       coalesce((SELECT list(label_text ORDER BY annotation_id) FROM week_annotations
                 WHERE week_key = week::VARCHAR AND label_text != ''), []) AS notes
FROM (${spikes_of_merchants})
