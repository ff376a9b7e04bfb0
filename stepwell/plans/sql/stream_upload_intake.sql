SELECT workspace_id, count(*) AS n_uploads, count(*) FILTER (usable) AS n_usable,
       sum(lines_used)::BIGINT AS lines_used, sum(lines_skipped)::BIGINT AS lines_skipped
FROM uploads JOIN (${upload_report}) USING (upload_id) GROUP BY workspace_id
