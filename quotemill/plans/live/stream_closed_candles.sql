SELECT symbol, date_trunc('hour', ts) AS window_start, first(price ORDER BY ts, message_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY ts, message_id) AS close, count(*) AS quotes
FROM good_quotes
WHERE date_trunc('hour', ts) + INTERVAL 1 HOUR <= (SELECT max(ts) FROM good_quotes) - INTERVAL 1 HOUR
GROUP BY ALL
