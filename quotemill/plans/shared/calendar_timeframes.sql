-- The calendar timeframes, with the length of their labels and their look-back.
SELECT *
FROM (VALUES ('1m', 7, INTERVAL 60 DAY), ('1y', 4, INTERVAL 365 DAY)) AS listed (timeframe, label_length, look_back)
