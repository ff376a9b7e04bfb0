WITH drops AS (${drops_of_merchants}), worst AS (
    SELECT * FROM drops WHERE is_worst
    QUALIFY row_number() OVER (PARTITION BY ds ORDER BY drop_tenths DESC, channel) = 1
)
SELECT w.ds, w.channel AS worst_channel, w.step_key AS worst_step, w.drop_tenths / 10 AS worst_drop,
       b.channel AS best_channel, b.drop_pct AS best_drop,
       CASE WHEN b.dropped > 0 THEN w.drop_tenths / 10 / b.drop_pct END AS ratio,
       CASE WHEN b.dropped > 0 AND w.drop_tenths * b.at_risk >= 1300 * b.dropped THEN
           printf('%s merchants abandon %s %.1fx more often than %s merchants.', w.channel, w.step_label,
                  (w.drop_tenths * b.at_risk + 50 * b.dropped) // (100 * b.dropped) / 10, b.channel)
       END AS sentence
FROM worst w LEFT JOIN drops b ON b.ds = w.ds AND b.step_order = w.step_order AND b.channel != w.channel
QUALIFY row_number() OVER (PARTITION BY w.ds ORDER BY b.drop_pct, b.channel) = 1
