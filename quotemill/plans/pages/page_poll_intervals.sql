WITH polls AS (
    SELECT url, make_timestamp(micros)::DATE AS day,
           (micros - lag(micros) OVER (PARTITION BY url ORDER BY micros)) / 1e6 AS pause
    FROM (SELECT DISTINCT url, epoch_us(fetched_at) AS micros FROM quote_pages)
)
SELECT url, day, count(*) AS polls, count(*) FILTER (pause <= 15) AS on_time, avg(pause) AS mean_pause_seconds,
       max(pause) AS longest_pause_seconds
FROM polls
GROUP BY url, day
