WITH paired AS (
    SELECT own.symbol, own.log_return AS y, leader.log_return AS x
    FROM daily_returns AS own JOIN daily_returns AS leader USING (day)
    WHERE leader.symbol = 'zorvanite' AND own.symbol <> 'zorvanite'
)
SELECT symbol, count(*)::INTEGER AS days, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM paired
GROUP BY symbol
HAVING count(*) >= 10 AND min(x) < max(x)
