SELECT upload_id AS ds, week_key AS week, * REPLACE (activated::INT AS activated) FROM (${upload_ingest})
