WITH merchants AS (${export_merchants}), tops AS (
    SELECT channel, dimension, dim_value, count(*) AS m
    FROM (UNPIVOT merchants ON device, business_type INTO NAME dimension VALUE dim_value)
    GROUP BY channel, dimension, dim_value
    QUALIFY row_number() OVER (PARTITION BY channel, dimension ORDER BY m DESC, dim_value) = 1
), channels AS (
    SELECT channel, count(*) AS n, sum(contains(lower(seller_type), 'first')::INT) AS m FROM merchants GROUP BY channel
)
SELECT c.channel, n, d.dim_value AS top_device, ((200 * d.m + n) // (2 * n))::INT AS device_pct,
       b.dim_value AS top_business_type, ((200 * b.m + n) // (2 * n))::INT AS business_type_pct,
       ((200 * c.m + n) // (2 * n))::INT AS first_time_pct
FROM channels c
LEFT JOIN tops d ON d.channel = c.channel AND d.dimension = 'device'
LEFT JOIN tops b ON b.channel = c.channel AND b.dimension = 'business_type'
