-- The last column of each lower-cased name in each file of the relation `inferred`. Without values it has no type.
SELECT * REPLACE (lower(column_name) AS column_name, CASE WHEN n_values > 0 THEN column_type END AS column_type)
FROM inferred WHERE column_name != ''
QUALIFY column_no = max(column_no) OVER (PARTITION BY upload_id, lower(column_name))
