SELECT symbol, ts::DATE AS day, count(*) AS ticks, count(price) AS price_count, avg(price) AS avg_price
FROM ticks
WHERE ts < TIMESTAMP '2023-04-08 00:00:00'
GROUP BY ALL
