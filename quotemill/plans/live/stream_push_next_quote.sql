SELECT request_id, r.symbol, message_id, price, (epoch_us(received_at) - epoch_us(requested_at)) // 1000 AS wait_ms
FROM requests AS r JOIN good_quotes AS q
  ON q.symbol = r.symbol AND received_at BETWEEN requested_at AND requested_at + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, message_id) = 1
