-- Each symbol's last quote of a day among those with a usable price and market cap.
SELECT ts::DATE AS day, symbol, price, market_cap
FROM good_quotes
WHERE isfinite(market_cap) AND market_cap > 0
QUALIFY row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY ts DESC, message_id DESC) = 1
