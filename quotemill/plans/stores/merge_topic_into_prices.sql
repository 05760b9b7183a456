SELECT min(message_id) AS first_message_id, symbol, ts, price
FROM good_quotes ANTI JOIN ticks USING (symbol, ts, price)
GROUP BY symbol, ts, price
