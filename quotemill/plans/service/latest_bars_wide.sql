WITH newest AS (
    SELECT * FROM current_bars
    WHERE symbol IS NOT NULL AND window_start <= TIMESTAMP '2024-04-07 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY window_start DESC) = 1
)
SELECT symbol,
       max(avg_price) FILTER (timeframe = '10s') AS avg_price_10s,
       max(avg_price) FILTER (timeframe = '1min') AS avg_price_1min,
       max(avg_price) FILTER (timeframe = '5min') AS avg_price_5min,
       max(avg_price) FILTER (timeframe = '15min') AS avg_price_15min,
       max(avg_price) FILTER (timeframe = '30min') AS avg_price_30min,
       max(avg_price) FILTER (timeframe = '1h') AS avg_price_1h,
       max(avg_price) FILTER (timeframe = '1d') AS avg_price_1d,
       max(avg_price) FILTER (timeframe = '1w') AS avg_price_1w
FROM newest
GROUP BY symbol
