SELECT ds, (sum(tenths) FILTER (age = 1) - sum(tenths) FILTER (age = 2)) / 10 AS move
FROM (${weeks_of_merchants}) GROUP BY ds
