SELECT message_id, symbol, logo, price, variation_1h, variation_24h, variation_7d, market_cap, volume, ts FROM quotes
