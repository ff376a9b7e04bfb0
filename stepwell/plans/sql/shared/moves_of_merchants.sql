WITH cells AS (${weeks_of_merchants})
SELECT b.ds, b.channel, b.week, a.week AS week0, a.tenths AS t0, b.tenths AS t1, a.n AS n0, b.n AS n1,
       a.k AS k0, b.k AS k1, CASE WHEN b.tenths < a.tenths THEN 'drop' ELSE 'rise' END AS direction
FROM cells a JOIN cells b ON a.ds = b.ds AND a.channel = b.channel AND a.age = b.age + 1
WHERE a.tenths > 0
