-- All messages, with their text as `body` if it is one JSON object.
SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, octet_length(payload) AS payload_bytes,
       CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
FROM (SELECT *, try(decode(payload)) AS text FROM quote_messages)
