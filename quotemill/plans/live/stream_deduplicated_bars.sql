SELECT symbol, date_trunc('minute', ts) AS window_start, count(*) AS quotes, avg(price) AS avg_price
FROM (SELECT DISTINCT symbol, ts, price FROM good_quotes)
GROUP BY ALL
