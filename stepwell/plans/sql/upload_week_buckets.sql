WITH spellings AS (
    SELECT week_text, count(*) AS n,
           CASE WHEN regexp_full_match(week_text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|[A-Z][a-z]{2} \d\d? \d{4}')
                THEN try_strptime(week_text, ['%Y-%m-%d', '%m/%d/%Y', '%b %d %Y'])
                WHEN regexp_full_match(week_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?')
                THEN try_strptime(week_text[:19], '%Y-%m-%dT%H:%M:%S')
                WHEN regexp_full_match(week_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?[+-]([01]\d|2[0-3]):[0-5]\d')
                THEN try_strptime(week_text[:19], '%Y-%m-%dT%H:%M:%S')
                     - to_minutes((week_text[-6] || '1')::INT * (60 * week_text[-5:-4]::INT + week_text[-2:]::INT))
           END AS moment
    FROM (${upload_fields}) WHERE week_text IS NOT NULL GROUP BY week_text
)
SELECT week_text, coalesce(date_trunc('week', moment)::DATE::VARCHAR, week_text) AS week_key,
       moment IS NOT NULL AS is_date, n
FROM spellings
