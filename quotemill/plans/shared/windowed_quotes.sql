-- Each quote with a time, once per fixed timeframe, with its window.
SELECT quotes.*, timeframe, length,
       time_bucket(length, ts, TIMESTAMP '1970-01-01') AS window_start, window_start + length AS window_end
FROM quotes JOIN timeframes ON ts IS NOT NULL
