WITH records AS (SELECT * FROM (${upload_records}) WHERE NOT is_header), picks AS (
    SELECT upload_id, line_no, field_name, nullif(first(trim(cells[position], blanks) ORDER BY alias_rank), '') AS cell
    FROM records JOIN (${upload_columns}) USING (upload_id), (${white_space})
    WHERE cells[position] != '' GROUP BY ALL
)
SELECT upload_id, line_no, max(cell) FILTER (field_name = 'channel') AS channel,
       max(cell) FILTER (field_name = 'business_type') AS business_type,
       max(cell) FILTER (field_name = 'seller_type') AS seller_type,
       max(cell) FILTER (field_name = 'device') AS device,
       max(cell) FILTER (field_name = 'week_text') AS week_text,
       max(cell) FILTER (field_name = 'steps_text') AS steps_text,
       max(cell) FILTER (field_name = 'dropped_text') AS dropped_text,
       max(cell) FILTER (field_name = 'activated_text') AS activated_text,
       max(cell) FILTER (field_name = 'days_text') AS days_text
FROM records LEFT JOIN picks USING (upload_id, line_no) GROUP BY upload_id, line_no
