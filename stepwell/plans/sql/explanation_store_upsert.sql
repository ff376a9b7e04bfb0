SELECT channel, reply_id, replied_ts, why, fix, metric
FROM model_replies JOIN (${reply_parse}) USING (reply_id) WHERE channel IS NOT NULL AND reply_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY replied_ts DESC, reply_id DESC) = 1
