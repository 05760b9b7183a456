SELECT tick_id, symbol, ts, price,
       median(price) OVER (PARTITION BY symbol, time_bucket(INTERVAL 7 DAY, ts, TIMESTAMP '1970-01-01')) AS median_price
FROM good_ticks
QUALIFY price > 2 * median_price OR price < median_price / 2
