-- The points that answer each valid request.
WITH periods AS (
    SELECT request_id, left(strftime(ts, '%Y-%m'), label_length) AS label, avg(price) AS price
    FROM requests JOIN calendar_timeframes USING (timeframe) JOIN ticks USING (symbol)
    WHERE ts BETWEEN requested_at - look_back AND requested_at
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC)::INTEGER AS position,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') AS label, avg_price AS price
FROM requests JOIN timeframes USING (timeframe) JOIN current_bars USING (timeframe, symbol)
WHERE window_start BETWEEN requested_at - look_back AND requested_at
QUALIFY position <= 10
UNION ALL
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY label)::INTEGER, label, price FROM periods
