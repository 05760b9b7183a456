SELECT message_id, received_at,
       CASE WHEN NOT is_object THEN 'not_json_object'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN price IS NULL THEN 'no_price'
            WHEN NOT isfinite(price) OR price <= 0 THEN 'bad_price' END AS reason,
       payload_bytes
FROM quotes
WHERE reason IS NOT NULL
