SELECT lower(symbol) AS symbol, coalesce(timeframe, '1d') AS timeframe, count(*) AS requests
FROM history_requests
WHERE coalesce(timeframe, '1d') IN (SELECT timeframe FROM timeframes UNION SELECT timeframe FROM calendar_timeframes)
GROUP BY 1, 2
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
