WITH written AS (
    SELECT timeframe, batch_id, count(*) AS copies, count(DISTINCT [avg_price]) AS prices
    FROM bar_log
    GROUP BY timeframe, batch_id, symbol, time_window
)
SELECT timeframe, batch_id, count(*) AS bars, count(*) FILTER (copies > 1) AS repeated_bars,
       count(*) FILTER (prices > 1) AS conflicting_bars
FROM written
GROUP BY timeframe, batch_id
HAVING repeated_bars > 0
