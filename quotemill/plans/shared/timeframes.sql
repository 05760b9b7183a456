-- The fixed timeframes, with their window length and look-back.
SELECT timeframe, to_seconds(seconds) AS length, to_seconds(seconds * windows) AS look_back
FROM (VALUES ('10s', 10, 11), ('1min', 60, 11), ('5min', 300, 10), ('15min', 900, 11),
             ('30min', 1800, 11), ('1h', 3600, 11), ('1d', 86400, 11), ('1w', 604800, 11)
     ) AS listed (timeframe, seconds, windows)
