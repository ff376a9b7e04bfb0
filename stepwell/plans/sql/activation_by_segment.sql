SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY activation_rate, dim_value)::INT AS rank_no
FROM (
    SELECT dimension, dim_value, count(*) AS n, count(*) FILTER (activated = 1) AS n_activated,
           ((2000 * n_activated + n) // (2 * n) - ((2000 * n_activated + n) % (4 * n) = 2 * n)::INT) / 10
               AS activation_rate
    FROM (UNPIVOT merchant_export ON business_type, device INTO NAME dimension VALUE dim_value)
    GROUP BY dimension, dim_value
)
