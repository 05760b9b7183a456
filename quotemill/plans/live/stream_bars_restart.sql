WITH first_delivery AS (SELECT max(ts) AS newest FROM quotes WHERE received_at < TIMESTAMP '2024-03-27 12:20:00')
SELECT timeframe, symbol, window_start, window_end, avg(price) AS avg_price
FROM windowed_quotes
WHERE received_at < TIMESTAMP '2024-03-27 12:20:00'
   OR coalesce(window_end > (SELECT newest FROM first_delivery) - length, true)
GROUP BY ALL
