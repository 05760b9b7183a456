-- The quotes with a symbol, a time and a usable price.
SELECT * FROM quotes WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
