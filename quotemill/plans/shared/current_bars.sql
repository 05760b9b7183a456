-- The latest version of each logged bar.
SELECT timeframe, symbol, make_timestamp(epoch_us(time_window.start_ts)) AS window_start,
       make_timestamp(epoch_us(time_window.end_ts)) AS window_end, avg_price, batch_id,
       count(*) OVER (PARTITION BY timeframe, symbol, time_window) AS versions
FROM bar_log
QUALIFY row_number() OVER (PARTITION BY timeframe, symbol, time_window ORDER BY batch_id DESC, entry_id DESC) = 1
