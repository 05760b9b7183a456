SELECT day, CASE WHEN ratio > 1 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (PARTITION BY day, ratio > 1 ORDER BY sign(1 - ratio) * ratio, symbol)::INTEGER AS position,
       symbol, close, ratio
FROM daily_returns
WHERE ratio <> 1
QUALIFY position <= 10
