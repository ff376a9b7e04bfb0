WITH merchants AS (${stream_progress})
SELECT * FROM (${batch_spikes_of_merchants})
