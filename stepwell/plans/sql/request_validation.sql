WITH bodies AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body_text) THEN body_text ELSE '{}' END AS body
    FROM explain_requests
), members AS (
    SELECT request_id, list(m.key) AS keys, last(m.value ORDER BY m.id) FILTER (m.key = 'tier') AS tier
    FROM bodies, json_each(body) m GROUP BY request_id
)
SELECT request_id,
       [k FOR k IN ['channel', 'n', 'activationRate', 'dropStep', 'dropPct', 'tier', 'evidenceBullets']
        IF NOT coalesce(list_contains(keys, k), false)] AS missing_fields,
       len(missing_fields) = 0 AS is_valid,
       coalesce(tier::VARCHAR IN ('"observed"', '"hypothesis"', '"needs_validation"'), false) AS tier_known
FROM bodies LEFT JOIN members USING (request_id)
