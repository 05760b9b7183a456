WITH observed AS (
    SELECT symbol, date_trunc('hour', ts) AS hour, avg(price) AS avg_price FROM good_ticks GROUP BY ALL
), hours AS (
    SELECT symbol, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour_start
    FROM observed
    GROUP BY symbol
)
SELECT hours.symbol, hour_start, avg_price, date_diff('hour', hour, hour_start)::INTEGER AS hours_carried
FROM hours ASOF JOIN observed ON hours.symbol = observed.symbol AND hour_start >= hour
WHERE hours_carried <= 24
