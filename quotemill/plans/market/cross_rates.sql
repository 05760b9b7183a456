WITH base AS (
    SELECT ts AS base_ts, arg_max(price, tick_id) AS base_price FROM good_ticks WHERE symbol = 'zorvanite' GROUP BY ts
)
SELECT tick_id, symbol, ts, CASE WHEN base_ts >= ts - INTERVAL 1 HOUR THEN base_ts END AS base_ts,
       CASE WHEN base_ts >= ts - INTERVAL 1 HOUR THEN price / base_price END AS rate
FROM good_ticks ASOF LEFT JOIN base ON ts >= base_ts
WHERE symbol <> 'zorvanite'
