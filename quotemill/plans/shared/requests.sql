-- Each request once, with its symbol in lower case and the default timeframe filled in.
SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at, lower(symbol) AS symbol,
       coalesce(timeframe, '1d') AS timeframe
FROM history_requests
