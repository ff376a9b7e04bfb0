WITH arrivals AS (
    SELECT *, date_trunc('week', received_ts)::DATE AS batch_week FROM (${step_events})
), seen AS (
    SELECT b.batch_week AS ds, e.*
    FROM (SELECT DISTINCT batch_week FROM arrivals) b JOIN arrivals e ON e.batch_week <= b.batch_week
), editions AS (
    SELECT ds, user_id, activated,
           (channel, business_type, seller_type, device, cohort_week, steps_completed, days_to_activate) AS new_row,
           lag(new_row) OVER history AS old_row, row_number() OVER history = 1 AS is_new
    FROM (${progress_of_seen}) WINDOW history AS (PARTITION BY user_id ORDER BY ds)
)
SELECT ds AS batch_week, count(*) FILTER (is_new) AS n_inserted,
       count(*) FILTER (NOT is_new AND new_row IS DISTINCT FROM old_row) AS n_updated,
       count(touched) - n_inserted - n_updated AS n_unchanged,
       count(*) AS n_stored, count(*) FILTER (activated = 1) AS n_activated
FROM editions LEFT JOIN (SELECT DISTINCT batch_week AS ds, user_id, true AS touched FROM arrivals) USING (ds, user_id)
GROUP BY ds
