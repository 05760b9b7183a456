WITH accepted AS (
    SELECT * FROM good_quotes
    WINDOW earlier AS (PARTITION BY symbol ORDER BY received_at, message_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(ts > max(ts) OVER earlier, true)
)
SELECT message_id, symbol, ts, lag(price) OVER (PARTITION BY symbol ORDER BY ts) AS previous_price, price,
       price / previous_price AS ratio
FROM accepted
QUALIFY ratio > 1.05::DOUBLE OR ratio < 0.95::DOUBLE
