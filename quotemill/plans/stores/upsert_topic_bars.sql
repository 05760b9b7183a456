WITH both_sides AS (
    SELECT timeframe, symbol, window_start, window_end, avg_price, false AS is_new FROM current_bars
    UNION ALL
    SELECT timeframe, symbol, window_start, window_end, avg_price, true FROM topic_bars
)
SELECT timeframe, symbol, window_start, window_end, last(avg_price ORDER BY is_new) AS avg_price,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_new) THEN 'inserted' ELSE 'kept' END AS action
FROM both_sides
GROUP BY timeframe, symbol, window_start, window_end
