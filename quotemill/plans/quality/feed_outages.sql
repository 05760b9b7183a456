WITH seen AS (SELECT DISTINCT symbol, ts FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL),
pauses AS (
    SELECT symbol, ts AS last_seen, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS next_seen,
           epoch_us(coalesce(next_seen, max(ts) OVER ())) - epoch_us(ts) AS micros
    FROM seen
)
SELECT symbol, last_seen, next_seen, micros // 1000000 AS gap_seconds FROM pauses WHERE micros > 86400000000
