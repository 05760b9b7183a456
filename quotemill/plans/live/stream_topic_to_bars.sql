SELECT timeframe, symbol, window_start, window_end, avg_price FROM topic_bars
