-- Latency per closed minute, API endpoint and host.
SELECT concat_ws('->', w, c, m) AS wcm, hostname AS host_name, avg(response_ms) AS avg_time,
       count(*) AS total_num, minute_start AS start_time,
       minute_start + INTERVAL 1 MINUTE AS end_time
FROM api_calls
WHERE minute_start + INTERVAL 1 MINUTE <= final_watermark
GROUP BY 1, 2, minute_start
