WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY day ORDER BY market_cap DESC)::INTEGER AS cap_rank,
           market_cap / sum(market_cap) OVER (PARTITION BY day) AS dominance
    FROM closing_quotes
)
SELECT today.*, eve.cap_rank AS previous_rank
FROM ranked AS today LEFT JOIN ranked AS eve ON today.symbol = eve.symbol AND today.day = eve.day + 1
