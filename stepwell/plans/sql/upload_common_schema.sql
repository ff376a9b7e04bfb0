WITH inferred AS MATERIALIZED (${inferred_columns})
SELECT workspace_id, column_name, min(column_no) AS first_column_no, count(*) AS n_files,
       count(*) FILTER (named.column_type = 'integer') AS integer_files,
       count(*) FILTER (named.column_type = 'decimal') AS decimal_files,
       count(*) FILTER (named.column_type = 'date') AS date_files,
       count(*) FILTER (named.column_type = 'text') AS text_files,
       sum(n_values) AS n_values, sum(n_null) AS n_null, sum(n_misfits) AS n_misfits,
       CASE WHEN count(DISTINCT named.column_type) = 1 THEN min(named.column_type)
            WHEN bool_and(named.column_type = 'decimal'
                          OR (named.column_type = 'integer' AND greatest(-min_number, max_number) < 2 ** 53))
            THEN 'decimal' ELSE 'text' END AS column_type
FROM (${named_columns}) named JOIN uploads USING (upload_id) GROUP BY workspace_id, column_name
