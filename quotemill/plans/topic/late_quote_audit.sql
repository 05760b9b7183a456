WITH judged AS (
    SELECT *, window_end <= max(ts) OVER earlier - length AS late
    FROM windowed_quotes
    WINDOW earlier AS (PARTITION BY timeframe ORDER BY received_at, message_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT timeframe, symbol, count(*) AS quotes, count(*) FILTER (late) AS late_quotes,
       count(DISTINCT window_start) FILTER (late) AS bars_affected
FROM judged
GROUP BY timeframe, symbol
