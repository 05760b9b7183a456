SELECT DISTINCT ON (symbol, ts)
       symbol, ts, count(*) OVER span AS ticks, avg(price) OVER span AS avg_price, max(price) OVER span AS high,
       min(price) OVER span AS low
FROM good_ticks
WINDOW span AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
