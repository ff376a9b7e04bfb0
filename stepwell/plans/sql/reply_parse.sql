WITH replies AS (SELECT DISTINCT reply_id, reply_text FROM model_replies), parts AS (
    SELECT reply_id,
           [trim(replace([line FOR line IN split(trim(reply_text, blanks), chr(10)) IF line ^@ marker][-1], marker, ''),
                 blanks)
            FOR marker IN ['WHY:', 'FIX:', 'METRIC:']] AS found
    FROM replies, (${white_space})
)
SELECT reply_id, found[1] AS why, found[2] AS fix, found[3] AS metric, list_count(found) = 3 AS complete FROM parts
