-- The offset of three hours earlier holds if it leads back to the same wall-clock time; so the first of a
-- repeated hour wins.
WITH readings AS (
    SELECT message_id, ts, timezone('Europe/Paris', ts) AS later,
           timezone('Europe/Paris', ts - INTERVAL 3 HOUR) + INTERVAL 3 HOUR AS earlier
    FROM quotes
    WHERE ts IS NOT NULL
), instants AS (
    SELECT message_id, epoch_us(CASE WHEN timezone('Europe/Paris', earlier) = ts THEN earlier ELSE later END) AS micros
    FROM readings
)
SELECT message_id, strftime(make_timestamp(micros), '%Y-%m-%d %H:%M:%S') AS utc_text, micros // 1000000 AS epoch_seconds
FROM instants
