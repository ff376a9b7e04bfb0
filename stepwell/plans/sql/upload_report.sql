WITH week_columns AS (
    SELECT upload_id, list(header_name ORDER BY alias_rank) AS names
    FROM (${upload_columns}) WHERE field_name = 'week_text' GROUP BY upload_id
)
SELECT upload_id, file_name, count(line_no) AS lines_total, count(line_no) - count(reason) AS lines_used,
       count(reason) AS lines_skipped, lines_used > 0 AS usable, names[1] AS week_column,
       coalesce(names[2:], []) AS other_week_columns
FROM uploads LEFT JOIN (${upload_verdicts}) USING (upload_id) LEFT JOIN week_columns USING (upload_id)
GROUP BY upload_id, file_name, names
