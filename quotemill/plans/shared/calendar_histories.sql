-- Every symbol's month and year histories at the report time.
WITH periods AS (
    SELECT timeframe, symbol, left(strftime(ts, '%Y-%m'), label_length) AS day, avg(price) AS price
    FROM ticks JOIN calendar_timeframes
      ON ts BETWEEN TIMESTAMP '2024-04-07 18:00:00' - look_back AND TIMESTAMP '2024-04-07 18:00:00'
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT timeframe, symbol, day, row_number() OVER (PARTITION BY timeframe, symbol ORDER BY day)::INTEGER AS position,
       price
FROM periods
