WITH horizons AS (
    SELECT message_id, symbol, price, unnest(['1h', '24h', '7d']) AS horizon,
           unnest([variation_1h, variation_24h, variation_7d]) AS reported, ts - to_hours(unnest([1, 24, 168])) AS since
    FROM good_quotes
), stored AS (
    SELECT symbol, ts AS base_ts, arg_max(price, tick_id) AS base_price FROM good_ticks GROUP BY symbol, ts
)
SELECT message_id, horizon, reported, base_ts, base_price, 100 * (price / base_price - 1) AS recomputed
FROM horizons ASOF LEFT JOIN stored ON horizons.symbol = stored.symbol AND since >= base_ts
