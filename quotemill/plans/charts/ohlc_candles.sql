SELECT timeframe, symbol, time_bucket(length, ts, TIMESTAMP '1970-01-01') AS window_start,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, count(*) AS ticks
FROM good_ticks JOIN timeframes ON timeframe IN ('1h', '1d', '1w')
GROUP BY ALL
