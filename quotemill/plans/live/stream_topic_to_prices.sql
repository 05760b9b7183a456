SELECT message_id, symbol, ts, price FROM quotes WHERE ts IS NOT NULL
