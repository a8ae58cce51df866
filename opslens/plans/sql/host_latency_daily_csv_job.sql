SELECT concat_ws('->', w, c, m) AS wcm, hostname AS host_name, avg(response_ms) AS avg_time,
       count(*) AS total_num, start_time, start_time + INTERVAL 1 DAY AS end_time
FROM (SELECT *, (event_time - INTERVAL 8 HOUR)::DATE + INTERVAL 8 HOUR AS start_time FROM api_calls)
WHERE start_time + INTERVAL 1 DAY <= final_watermark
GROUP BY 1, 2, start_time
