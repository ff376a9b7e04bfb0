-- Every non-empty line with its cells; null cells where the quoting is broken.
SELECT * EXCLUDE (record),
       CASE WHEN regexp_full_match(record, '(("([^"]|"")*"|[^",\r\n]*),)+') THEN
           [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS cells
FROM (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_header,
           CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END || ',' AS record
    FROM upload_lines WHERE line_text != ''
)
