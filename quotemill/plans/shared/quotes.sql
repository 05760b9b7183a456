-- Every message, decoded.
WITH typed AS (
    SELECT message_id, key,
           CASE WHEN json_type = 'string' THEN value ->> '$' END AS text,
           CASE WHEN json_type = 'number' THEN value::VARCHAR::DOUBLE END AS number
    FROM members
), fields AS (
    SELECT message_id,
           lower(max(text) FILTER (key = 'symbol')) AS symbol,
           max(text) FILTER (key = 'logo') AS logo,
           max(number) FILTER (key = 'price') AS price,
           max(number) FILTER (key = 'variation_1h') AS variation_1h,
           max(number) FILTER (key = 'variation_24h') AS variation_24h,
           max(number) FILTER (key = 'variation_7d') AS variation_7d,
           coalesce(max(number) FILTER (key = 'capitalisation_boursiere'),
                    max(number) FILTER (key = 'Capitalisation boursière')) AS market_cap,
           max(number) FILTER (key = 'volume') AS volume,
           max(text) FILTER (key = 'timestamp') AS stamp
    FROM typed
    GROUP BY message_id
)
SELECT messages.* EXCLUDE (body), body IS NOT NULL AS is_object, fields.* EXCLUDE (message_id, stamp),
       CASE WHEN strftime(try_cast(stamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = stamp THEN stamp::TIMESTAMP END AS ts
FROM messages LEFT JOIN fields USING (message_id)
