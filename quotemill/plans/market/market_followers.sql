WITH moves AS (
    SELECT symbol, day, least(greatest(log_return, -0.5), 0.5) AS move FROM daily_returns
), market AS (
    SELECT day, median(move) AS move FROM moves GROUP BY day
), figures AS (
    SELECT symbol, count(*)::INTEGER AS days, corr(moves.move, today.move) AS same_day,
           corr(moves.move, eve.move) AS day_after
    FROM moves JOIN market AS today ON today.day = moves.day JOIN market AS eve ON eve.day + 1 = moves.day
    GROUP BY symbol
    HAVING count(*) >= 30 AND min(moves.move) < max(moves.move)
       AND min(today.move) < max(today.move) AND min(eve.move) < max(eve.move)
)
SELECT *, day_after > 3 / sqrt(days) AS follows_late FROM figures
