-- The last value of each top-level key of each message.
SELECT message_id, received_at, m.key, m.value,
       CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
FROM messages, json_each(body) AS m
QUALIFY row_number() OVER (PARTITION BY message_id, m.key ORDER BY m.id DESC) = 1
