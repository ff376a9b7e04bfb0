-- Every column of every upload with a usable header: its inferred type, and the cells that fit it.
WITH records AS MATERIALIZED (${upload_records}), headers AS (
    SELECT upload_id, cells AS names FROM records WHERE is_header AND cells IS NOT NULL
), judged AS (
    SELECT upload_id, cells, coalesce(len(cells) <= len(names), false) AS good
    FROM records JOIN headers USING (upload_id) WHERE NOT is_header
), totals AS (
    SELECT upload_id, count(*) FILTER (good) AS loaded, count(*) FILTER (NOT good) AS bad_records
    FROM headers LEFT JOIN judged USING (upload_id) GROUP BY upload_id
), readings AS (
    SELECT upload_id, column_no, nullif(trim(cell, blanks), '') AS content,
           CASE WHEN regexp_full_match(content, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(content AS DOUBLE)) THEN try_cast(content AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d') AND content NOT LIKE '0000%'
                THEN try_cast(content AS DATE) END AS day
    FROM (SELECT upload_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no FROM judged WHERE good),
         (${white_space})
), votes AS (
    SELECT upload_id, column_no, column_name, count(content) AS filled, count(number) AS numbers, count(day) AS days,
           count(*) FILTER (number = floor(number) AND try_cast(content AS BIGINT) IS NOT NULL) AS integers,
           filled > 0 AND 10 * numbers >= 9 * filled AS is_number, filled > 0 AND 10 * days >= 9 * filled AS is_date,
           CASE WHEN is_number THEN min(number) END AS min_number,
           CASE WHEN is_number THEN max(number) END AS max_number,
           CASE WHEN is_date THEN min(day) END AS min_date, CASE WHEN is_date THEN max(day) END AS max_date
    FROM (
        SELECT upload_id, trim(unnest(names), blanks) AS column_name, generate_subscripts(names, 1) AS column_no
        FROM headers, (${white_space})
    ) LEFT JOIN readings USING (upload_id, column_no)
    GROUP BY upload_id, column_no, column_name
)
SELECT upload_id, column_no::INT AS column_no, column_name,
       CASE WHEN is_number AND integers = numbers THEN 'integer' WHEN is_number THEN 'decimal'
            WHEN is_date THEN 'date' ELSE 'text' END AS column_type,
       CASE WHEN is_number THEN numbers WHEN is_date THEN days ELSE filled END AS n_values,
       loaded - filled AS n_null, filled - n_values AS n_misfits, bad_records,
       min_number, max_number, min_date, max_date
FROM votes JOIN totals USING (upload_id)
