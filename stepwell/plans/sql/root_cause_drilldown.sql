WITH facts AS (
    SELECT * FROM (
        UNPIVOT (SELECT row_number() OVER () AS id, channel, (activated = 1)::INT AS k,
                        business_type, device, seller_type
                 FROM merchant_export WHERE channel IS NOT NULL)
        ON business_type, device, seller_type INTO NAME dimension VALUE dim_value
    )
), level0 AS (
    SELECT channel, 100 * count(*) FILTER (activated = 1) / count(*) AS rate FROM merchant_export GROUP BY channel
), level1 AS (
    WITH current AS (SELECT facts.*, rate AS above FROM facts JOIN level0 USING (channel)) ${weakest_value_of_current}
), level2 AS (
    WITH current AS (SELECT * FROM facts JOIN (SELECT unnest(ids) AS id, rate AS above FROM level1) USING (id))
    ${weakest_value_of_current}
), level3 AS (
    WITH current AS (SELECT * FROM facts JOIN (SELECT unnest(ids) AS id, rate AS above FROM level2) USING (id))
    ${weakest_value_of_current}
)
SELECT channel, depth, dimension, dim_value, n, rate AS activation_rate
FROM (SELECT 1 AS depth, * FROM level1 UNION ALL SELECT 2, * FROM level2 UNION ALL SELECT 3, * FROM level3)
