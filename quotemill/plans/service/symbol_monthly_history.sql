SELECT day, price FROM calendar_histories WHERE symbol = 'zorvanite' AND timeframe = '1m' ORDER BY position
