SELECT timeframe, symbol, time_bucket(length, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(length, ts, TIMESTAMP '1970-01-01') + length AS window_end,
       avg(price) AS avg_price, count(price) AS price_count
FROM ticks JOIN timeframes ON ts IS NOT NULL
GROUP BY ALL
