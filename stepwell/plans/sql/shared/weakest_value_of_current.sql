-- A dimension that was already used cannot win again, since its one value has the rate of all current rows.
SELECT channel, dimension, dim_value, count(*) AS n, 100 * sum(k) / count(*) AS rate, list(id) AS ids
FROM current GROUP BY channel, dimension, dim_value, above HAVING n >= 50 AND rate < above
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY rate, dimension, dim_value) = 1
