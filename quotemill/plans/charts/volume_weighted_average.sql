WITH kept AS (
    SELECT *, CASE WHEN isfinite(volume) AND volume > 0 THEN volume END AS weight
    FROM good_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY message_id DESC) = 1
)
SELECT symbol, ts::DATE AS day, count(*) AS quotes, avg(price) AS avg_price,
       sum(price * weight) / sum(weight) AS weighted_price
FROM kept
GROUP BY ALL
