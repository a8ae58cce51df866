-- The API log entries with a valid time, and the watermark that the whole log reaches.
SELECT *, date_trunc('minute', event_time) AS minute_start,
       max(event_time) OVER () - INTERVAL 5 SECOND AS final_watermark
FROM api_lines
WHERE event_time IS NOT NULL
