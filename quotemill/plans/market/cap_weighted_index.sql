WITH days AS (
    SELECT today.day, count(eve.symbol) AS constituents,
           coalesce(sum(eve.market_cap * today.price / eve.price) / sum(eve.market_cap), 1) AS growth
    FROM closing_quotes AS today
    LEFT JOIN closing_quotes AS eve ON today.symbol = eve.symbol AND today.day = eve.day + 1
    GROUP BY today.day
)
SELECT *, 100 * product(growth) OVER (ORDER BY day) AS index_level FROM days
