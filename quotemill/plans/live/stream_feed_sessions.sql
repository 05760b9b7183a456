WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts) + INTERVAL 60 SECOND, true) AS opens
    FROM good_quotes
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY symbol ORDER BY ts) AS session FROM marked
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS quotes, avg(price) AS avg_price
FROM numbered
GROUP BY symbol, session
