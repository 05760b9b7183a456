SELECT key AS field, json_type, count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen,
       key IN ('symbol', 'logo', 'price', 'variation_1h', 'variation_24h', 'variation_7d',
               'capitalisation_boursiere', 'Capitalisation boursière', 'volume', 'timestamp') AS known
FROM members
GROUP BY key, json_type
