WITH instants AS (
    SELECT symbol, ts, arg_max(price, tick_id) AS price FROM good_ticks GROUP BY symbol, ts
), spans AS (
    SELECT *, least(lead(ts, 1, ts) OVER (PARTITION BY symbol ORDER BY ts), ts + INTERVAL 24 HOUR) AS until
    FROM instants
), days AS (
    SELECT *, unnest([ts::DATE, ts::DATE + 1]) AS day FROM spans
), shares AS (
    SELECT *, epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(ts, day::TIMESTAMP)) AS held FROM days
)
SELECT symbol, day, sum(held) / 1e6 AS covered_seconds, sum(price * held) / sum(held) AS twap
FROM shares
WHERE held > 0
GROUP BY symbol, day
