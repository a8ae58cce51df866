SELECT service, lag(event_time) OVER (PARTITION BY service ORDER BY event_time) AS last_seen,
       event_time AS next_seen, date_diff('second', last_seen, next_seen) AS silent_seconds
FROM (SELECT DISTINCT w AS service, event_time FROM api_calls)
QUALIFY silent_seconds >= 900
