SELECT q.request_id, reply_id, (epoch_us(replied_ts) - epoch_us(requested_ts)) / 1e6 AS latency_seconds,
       CASE WHEN reply_id IS NULL THEN 'unanswered' WHEN reply_text IS NULL THEN 'failed' ELSE 'answered' END AS outcome
FROM (SELECT DISTINCT * FROM explain_requests) q
LEFT JOIN (SELECT DISTINCT * FROM model_replies) r
       ON r.request_id = q.request_id AND replied_ts BETWEEN requested_ts AND requested_ts + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY replied_ts, reply_id) = 1
