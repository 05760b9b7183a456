SELECT timeframe, symbol, window_start, avg(price) AS avg_price, count(price) AS price_count,
       count(DISTINCT time_bucket(INTERVAL 7 DAY, received_at, TIMESTAMP '1970-01-01')) AS loads
FROM windowed_quotes
WHERE timeframe IN ('1h', '1d', '1w')
GROUP BY ALL
