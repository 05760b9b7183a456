WITH payloads AS (
    SELECT min(messages.received_at) AS first_at, max(messages.received_at) AS last_at, count(*) AS copies
    FROM messages JOIN quote_messages USING (message_id)
    WHERE message_id IN (SELECT message_id FROM quotes WHERE ts IS NOT NULL)
    GROUP BY payload
)
SELECT first_at::DATE AS day, count(*) AS payloads, count(*) FILTER (copies > 1) AS retried,
       sum(copies - 1)::BIGINT AS extra_copies, max(epoch_us(last_at) - epoch_us(first_at)) // 1000 AS longest_retry_ms
FROM payloads
GROUP BY day
