WITH known AS (
    SELECT DISTINCT symbol, received_at,
           max({'ts': ts, 'id': message_id, 'price': price}) OVER (PARTITION BY symbol ORDER BY received_at) AS quote
    FROM good_quotes
)
SELECT request_id, quote.id AS message_id, quote.ts AS quote_ts, quote.price AS price,
       floor((epoch_us(requested_at) - epoch_us(quote.ts)) / 1000)::BIGINT AS age_ms
FROM requests ASOF LEFT JOIN known ON requests.symbol = known.symbol AND requested_at >= received_at
