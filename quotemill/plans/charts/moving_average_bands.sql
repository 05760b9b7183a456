SELECT symbol, hour_start, close, avg(close) OVER recent AS sma,
       sma + 2 * stddev_pop(close) OVER recent AS upper_band, sma - 2 * stddev_pop(close) OVER recent AS lower_band
FROM hourly_closes
WINDOW recent AS (PARTITION BY symbol ORDER BY hour_start ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
