WITH peaks AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY day) AS peak FROM daily_closes
), troughs AS (
    SELECT symbol, peak, close / peak AS ratio, CASE WHEN close < peak THEN day END AS trough_day
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close / peak, day) = 1
)
SELECT symbol, 1 - ratio AS drawdown, min(day) FILTER (day <= trough_day AND close = peak) AS peak_day, trough_day,
       min(day) FILTER (day > trough_day AND close >= peak) AS recovery_day
FROM troughs JOIN daily_closes USING (symbol)
GROUP BY symbol, ratio, trough_day
