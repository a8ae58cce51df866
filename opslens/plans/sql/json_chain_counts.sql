SELECT coalesce(fields['method'], '') AS m, date_trunc('minute', event_time) AS window_start,
       count(*) AS call_count
FROM app_lines
WHERE window_start + INTERVAL 70 SECOND <= (SELECT max(event_time) FROM app_lines)
GROUP BY ALL
