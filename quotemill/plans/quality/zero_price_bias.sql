SELECT symbol, ts::DATE AS day, count(*) AS prices, count(*) FILTER (price = 0) AS zeros,
       avg(price) AS avg_with_zeros, avg(price) FILTER (price <> 0) AS avg_without_zeros
FROM ticks
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)
GROUP BY ALL
HAVING zeros > 0
