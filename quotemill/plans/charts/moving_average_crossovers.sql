WITH trends AS (
    SELECT symbol, day, avg(close) OVER (in_order ROWS 6 PRECEDING) AS fast,
           avg(close) OVER (in_order ROWS 29 PRECEDING) AS slow
    FROM daily_closes
    WINDOW in_order AS (PARTITION BY symbol ORDER BY day)
    QUALIFY row_number() OVER in_order >= 30
)
SELECT symbol, day, CASE WHEN fast > slow THEN 'up' ELSE 'down' END AS direction, fast, slow
FROM trends
WHERE abs(fast - slow) > 1e-9 * slow
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY day)
