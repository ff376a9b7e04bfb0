SELECT upload_id, line_no, reason, line_text
FROM (${upload_verdicts}) JOIN upload_lines USING (upload_id, line_no) WHERE reason IS NOT NULL
