-- The bars of all quotes.
SELECT timeframe, symbol, window_start, window_end, avg(price) AS avg_price FROM windowed_quotes GROUP BY ALL
