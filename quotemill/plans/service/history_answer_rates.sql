WITH lengths AS (
    SELECT request_id, count(*) AS points FROM answers GROUP BY request_id
)
SELECT requested_at::DATE AS day, timeframe, count(*) AS requests, count(*) FILTER (points IS NULL) AS empty_answers,
       avg(coalesce(points, 0)) AS mean_points
FROM requests LEFT JOIN lengths USING (request_id)
WHERE timeframe IN (SELECT timeframe FROM timeframes UNION ALL SELECT timeframe FROM calendar_timeframes)
GROUP BY ALL
