WITH inferred AS MATERIALIZED (${inferred_columns}), named AS MATERIALIZED (${named_columns}), pairs AS (
    SELECT workspace_id, upload_id,
           lag(upload_id) OVER (PARTITION BY workspace_id ORDER BY uploaded_ts, upload_id) AS previous_id
    FROM uploads WHERE upload_id IN (SELECT upload_id FROM inferred) QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT pairs.*, column_name, column_type AS old_type FROM pairs JOIN named ON named.upload_id = previous_id
), later AS (
    SELECT pairs.*, column_name, column_type AS new_type FROM pairs JOIN named ON named.upload_id = pairs.upload_id
), compared AS (
    SELECT *, CASE WHEN earlier.column_name IS NULL THEN 'added' WHEN later.column_name IS NULL THEN 'removed'
                   WHEN old_type != new_type THEN 'retyped' END AS change
    FROM earlier FULL JOIN later USING (workspace_id, upload_id, previous_id, column_name)
)
SELECT compared.*, field_name,
       CASE change WHEN 'retyped' THEN old_type != 'text' AND (old_type, new_type) != ('decimal', 'integer')
                   ELSE change = 'removed' END AS breaking
FROM compared LEFT JOIN field_aliases ON header_name = column_name WHERE change IS NOT NULL
