-- The last column of each upload under every known header name.
SELECT upload_id, header_name, field_name, alias_rank, max(position) AS position
FROM (
    SELECT upload_id, lower(trim(unnest(cells), blanks)) AS header_name, generate_subscripts(cells, 1) AS position
    FROM (${upload_records}), (${white_space}) WHERE is_header
) JOIN field_aliases USING (header_name)
GROUP BY ALL
