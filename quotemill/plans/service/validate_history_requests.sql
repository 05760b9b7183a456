WITH sources AS (
    SELECT timeframe, 'aggregated_' || timeframe AS source, look_back FROM timeframes
    UNION ALL
    SELECT timeframe, 'price', look_back FROM calendar_timeframes
)
SELECT request_id, symbol, timeframe, CASE WHEN source IS NULL THEN 400 ELSE 200 END AS status,
       CASE WHEN source IS NULL THEN 'Invalid timeframe parameter' END AS error,
       source, requested_at - look_back AS lower_bound
FROM requests LEFT JOIN sources USING (timeframe)
