WITH delivered AS (
    SELECT *, dense_rank() OVER (ORDER BY time_bucket(INTERVAL 7 DAY, received_at, TIMESTAMP '1970-01-01')) AS delivery
    FROM quotes
)
SELECT DISTINCT ON (delivery, symbol, window_start)
       delivery::INTEGER AS delivery, symbol, ts::DATE::TIMESTAMP AS window_start,
       avg(price) OVER (PARTITION BY symbol, ts::DATE ORDER BY delivery) AS avg_price
FROM delivered
WHERE ts IS NOT NULL
