SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       coalesce(sum(payload_bytes), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (ts IS NULL) AS undated,
       count(*) FILTER (symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0) AS good,
       count(*) FILTER (price = 0) AS zero_prices,
       count(*) FILTER (received_at > ts + INTERVAL 10 SECOND) AS delayed
FROM quotes
GROUP BY ALL
