WITH cells AS (
    SELECT channel, cohort_week, count(*) AS n, count(*) FILTER (activated = 1) AS k,
           dense_rank() OVER (ORDER BY cohort_week) AS week_no
    FROM merchants WHERE channel IS NOT NULL AND cohort_week IS NOT NULL GROUP BY channel, cohort_week
), rated AS (
    SELECT *, ((2000 * k + n) // (2 * n) - ((2000 * k + n) % (4 * n) = 2 * n)::INT) / 10 AS rate FROM cells
)
SELECT b.channel, b.cohort_week, a.rate AS from_rate, b.rate AS to_rate,
       CASE WHEN b.k * a.n < a.k * b.n THEN 'drop' ELSE 'rise' END AS direction
FROM rated a JOIN rated b ON a.channel = b.channel AND b.week_no = a.week_no + 1
WHERE a.k > 0 AND 100 * abs(b.k * a.n - a.k * b.n) > 35 * a.k * b.n
