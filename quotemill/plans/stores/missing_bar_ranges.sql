SELECT timeframe, symbol, window_end AS gap_start,
       lead(window_start) OVER (PARTITION BY timeframe, symbol ORDER BY window_start) AS gap_end,
       date_diff('second', gap_start, gap_end) // date_diff('second', window_start, window_end) AS missing_bars
FROM current_bars
WHERE symbol IS NOT NULL
QUALIFY gap_end > gap_start
