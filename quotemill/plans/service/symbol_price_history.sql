SELECT date, price FROM bar_histories WHERE symbol = 'zorvanite' AND timeframe = '1d' ORDER BY position
