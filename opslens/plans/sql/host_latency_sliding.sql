WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 30 SECOND, event_time) - to_seconds(unnest([0, 30])) AS start_time
    FROM api_calls
)
SELECT concat_ws('->', w, c, m) AS wcm, hostname AS host_name, start_time,
       start_time + INTERVAL 1 MINUTE AS end_time, avg(response_ms) AS avg_time,
       count(*) AS total_num
FROM placed
WHERE start_time + INTERVAL 1 MINUTE <= final_watermark
GROUP BY 1, 2, 3
