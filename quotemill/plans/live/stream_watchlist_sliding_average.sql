WITH windows AS (
    SELECT symbol, price, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(5 * unnest(range(12))) AS window_start
    FROM good_quotes
    WHERE symbol IN (SELECT lower(asset_name) FROM watchlist)
)
SELECT symbol, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS quotes, avg(price) AS avg_price
FROM windows
GROUP BY ALL
