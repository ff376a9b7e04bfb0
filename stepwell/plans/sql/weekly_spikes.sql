WITH merchants AS (SELECT * FROM merchant_export)
SELECT * FROM (${batch_spikes_of_merchants})
