-- Each symbol's last good price of an hour.
SELECT symbol, date_trunc('hour', ts) AS hour_start, price AS close
FROM good_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('hour', ts) ORDER BY ts DESC, tick_id DESC) = 1
