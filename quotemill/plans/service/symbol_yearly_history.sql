SELECT day, price FROM calendar_histories WHERE symbol = 'zorvanite' AND timeframe = '1y' ORDER BY position
