SELECT symbol, day, log_return, (count(*) OVER recent)::INTEGER AS returns_used,
       stddev_samp(log_return) OVER recent * sqrt(365) AS volatility
FROM daily_returns
WINDOW recent AS (PARTITION BY symbol ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)
