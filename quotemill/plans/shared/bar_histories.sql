-- Every symbol's histories of the fixed timeframes at the report time.
SELECT timeframe, symbol,
       row_number() OVER (PARTITION BY timeframe, symbol ORDER BY window_start DESC)::INTEGER AS position,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') AS date, avg_price AS price
FROM current_bars JOIN timeframes USING (timeframe)
WHERE symbol IS NOT NULL
  AND window_start BETWEEN TIMESTAMP '2024-04-07 18:00:00' - look_back AND TIMESTAMP '2024-04-07 18:00:00'
QUALIFY position <= 10
