-- The groups of symbols that shared logos connect.
WITH RECURSIVE uses AS (
    SELECT DISTINCT symbol, nullif(logo, '') AS logo FROM quotes WHERE symbol <> ''
), reached AS (
    SELECT symbol, symbol AS other FROM uses
    UNION
    SELECT reached.symbol, far.symbol
    FROM reached JOIN uses AS near ON near.symbol = other JOIN uses AS far ON far.logo = near.logo
)
SELECT symbol, min(other) AS group_symbol, count(DISTINCT other) AS group_size FROM reached GROUP BY symbol
