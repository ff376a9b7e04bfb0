SELECT ds, channel, count(*) AS n, count(*) FILTER (activated = 1) AS k, (2000 * k + n) // (2 * n) AS tenths
FROM merchants GROUP BY ds, channel
