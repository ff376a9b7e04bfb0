WITH sizes AS (
    SELECT upload_id, count(*) AS n, count(*) FILTER (activated) AS k, count(DISTINCT channel) AS channels
    FROM (${upload_ingest}) GROUP BY upload_id
), history AS (
    SELECT workspace_id, first(upload_id ORDER BY uploaded_ts DESC, upload_id DESC) FILTER (n > 0) AS upload_id,
           count(*) - count(n) AS uploads_refused,
           first(n IS NULL ORDER BY uploaded_ts DESC, upload_id DESC) AS last_refused
    FROM uploads LEFT JOIN sizes USING (upload_id) GROUP BY workspace_id
)
SELECT history.workspace_id, upload_id AS current_upload_id, file_name, coalesce(sizes.n, 0) AS n,
       coalesce(k, 0) AS n_activated, coalesce(channels, 0) AS n_channels, uploads_refused, last_refused
FROM history LEFT JOIN uploads USING (upload_id) LEFT JOIN sizes USING (upload_id)
