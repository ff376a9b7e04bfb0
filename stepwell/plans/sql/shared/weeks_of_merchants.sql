SELECT ds, channel, week, count(*) AS n, count(*) FILTER (activated = 1) AS k, (2000 * k + n) // (2 * n) AS tenths,
       dense_rank() OVER (PARTITION BY ds ORDER BY week DESC) AS age
FROM merchants WHERE week IS NOT NULL GROUP BY ds, channel, week
