WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id)
            - row_number() OVER (PARTITION BY symbol, price ORDER BY ts, tick_id) AS run
    FROM good_ticks
)
SELECT first(tick_id ORDER BY ts, tick_id) AS first_tick_id, symbol, price, min(ts) AS run_start, max(ts) AS run_end,
       count(*) AS ticks
FROM numbered
GROUP BY symbol, price, run
HAVING count(*) >= 5 AND max(ts) >= min(ts) + INTERVAL 60 SECOND
