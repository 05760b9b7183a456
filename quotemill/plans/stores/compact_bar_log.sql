SELECT timeframe, symbol, window_start, window_end, avg_price, batch_id, versions FROM current_bars
