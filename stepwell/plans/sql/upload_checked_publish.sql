WITH used AS (SELECT count(*) AS lines_used FROM (${upload_ingest})), skipped AS (
    SELECT count(*) AS lines_skipped, count(*) FILTER (reason = 'no_channel') AS n_no_channel,
           count(*) FILTER (reason = 'bad_steps') AS n_bad_steps,
           count(*) FILTER (reason = 'no_progress') AS n_no_progress
    FROM (${upload_rejects})
)
SELECT *, lines_used + lines_skipped AS lines_total,
       CASE WHEN lines_used = 0 THEN
           'Only 0 of ' || lines_skipped || ' data lines give a channel and a merchant''s progress.'
       END AS error
FROM used, skipped
