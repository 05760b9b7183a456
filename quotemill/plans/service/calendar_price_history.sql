SELECT timeframe, symbol, day, position, price FROM calendar_histories
