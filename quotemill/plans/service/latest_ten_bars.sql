SELECT timeframe, symbol, position, date, price FROM bar_histories
