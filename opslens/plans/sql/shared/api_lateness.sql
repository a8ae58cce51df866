-- Each timed API call with the watermark of its shard when it came.
SELECT *, coalesce(minute_start + INTERVAL 1 MINUTE <= watermark, false) AS is_late
FROM (SELECT *, max(event_time) OVER earlier - INTERVAL 5 SECOND AS watermark
      FROM api_calls
      WINDOW earlier AS (PARTITION BY shard ORDER BY shard_pos
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
