WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY received_at, message_id) AS number FROM quotes
), instants AS (
    SELECT received_at, min(number) AS first_number FROM numbered GROUP BY received_at
), slots AS (
    SELECT request_id, first_number, unnest(range(CASE timeframe WHEN '10s' THEN 10 ELSE 60 END)) AS skipped
    FROM requests ASOF JOIN instants ON requested_at < received_at
    WHERE timeframe IN ('10s', '1min')
)
SELECT request_id, (skipped + 1)::INTEGER AS position, message_id, symbol, ts, price
FROM slots JOIN numbered ON number = first_number + skipped
