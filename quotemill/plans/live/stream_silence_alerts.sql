SELECT symbol, ts AS last_seen, price AS last_price
FROM good_quotes
QUALIFY coalesce(lead(ts) OVER (PARTITION BY symbol ORDER BY ts, message_id) > ts + INTERVAL 24 HOUR, true)
    AND ts + INTERVAL 24 HOUR <= max(ts) OVER () - INTERVAL 1 HOUR
