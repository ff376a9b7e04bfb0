SELECT request_id,
       CASE WHEN NOT is_valid THEN 400 WHEN NOT tier_known OR reply_text IS NULL THEN 500
            WHEN NOT complete THEN 502 ELSE 200 END AS status_code,
       CASE WHEN status_code = 200 THEN p.why END AS why, CASE WHEN status_code = 200 THEN p.fix END AS fix,
       CASE WHEN status_code = 200 THEN p.metric END AS metric,
       CASE WHEN NOT is_valid THEN 'Missing fields: ' || array_to_string(missing_fields, ', ')
            WHEN NOT tier_known THEN 'Unknown evidence tier'
            WHEN reply_id IS NULL THEN 'The model never replied'
            WHEN reply_text IS NULL THEN concat_ws(': ', 'The model call failed', error_text)
            WHEN NOT complete THEN 'The reply lacks a WHY, FIX or METRIC line' END AS error_message
FROM (${request_validation}) LEFT JOIN model_replies USING (request_id) LEFT JOIN (${reply_parse}) p USING (reply_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_ts DESC, reply_id DESC) = 1
