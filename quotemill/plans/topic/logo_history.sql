WITH sightings AS (
    SELECT symbol, ts, arg_max(logo, message_id) AS logo
    FROM quotes
    WHERE symbol IS NOT NULL AND logo IS NOT NULL AND ts IS NOT NULL
    GROUP BY symbol, ts
), changes AS (
    SELECT * FROM sightings QUALIFY logo IS DISTINCT FROM lag(logo) OVER (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, (row_number() OVER in_order)::INTEGER AS version, logo, ts AS valid_from,
       lead(ts) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)
