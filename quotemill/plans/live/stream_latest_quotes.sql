SELECT symbol, message_id, ts, logo, price, variation_1h, variation_24h, variation_7d, market_cap, volume
FROM good_quotes
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, message_id DESC) = 1
