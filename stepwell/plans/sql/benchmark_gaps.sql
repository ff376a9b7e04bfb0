WITH merchants AS (${export_merchants})
SELECT channel, tenths / 10 AS activation_rate, 100 * sum(k) OVER () / sum(n) OVER () AS company_rate,
       greatest(company_rate - activation_rate, 0) AS gap_to_company,
       greatest(40 - activation_rate, 0) AS gap_to_target, greatest(35 - activation_rate, 0) AS gap_to_industry,
       row_number() OVER (ORDER BY tenths, channel) = 1 AS is_weakest
FROM (${channels_of_merchants})
