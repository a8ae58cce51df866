SELECT m, date_trunc('minute', event_time) AS window_start, count(*) AS call_count
FROM json_calls
WHERE window_start + INTERVAL 70 SECOND <= (SELECT max(event_time) FROM json_calls)
GROUP BY ALL
