-- All ticks, with lower-cased symbols and times in UTC.
SELECT tick_id, lower(symbol) AS symbol, make_timestamp(epoch_us(ts)) AS ts, price
FROM price_ticks
