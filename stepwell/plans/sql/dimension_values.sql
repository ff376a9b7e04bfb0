WITH merchants AS (SELECT channel, business_type, device, seller_type, week::VARCHAR AS week FROM (${export_merchants}))
SELECT dimension, dim_value, count(*) AS n
FROM (UNPIVOT merchants ON COLUMNS(*) INTO NAME dimension VALUE dim_value) GROUP BY ALL
