WITH merchants AS (${view_merchants})
SELECT ds AS filter_id, channel, week AS week_start, t0 / 10 AS from_rate, t1 / 10 AS to_rate, direction
FROM (${spikes_of_merchants})
