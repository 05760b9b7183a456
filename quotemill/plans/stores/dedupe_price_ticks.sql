SELECT symbol, ts, max(tick_id) AS tick_id, arg_max(price, tick_id) AS price, count(*) AS copies,
       count(DISTINCT price) > 1 AS conflicting
FROM good_ticks
GROUP BY symbol, ts
