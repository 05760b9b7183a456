-- Each symbol's last good price of a day.
SELECT symbol, ts::DATE AS day, price AS close
FROM good_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY ts DESC, tick_id DESC) = 1
