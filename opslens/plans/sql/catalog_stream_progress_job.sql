SELECT stream_name, hour_start, count(*) AS record_count,
       count(*) FILTER (reached IS NULL) AS untimed_count,
       max(max(reached)) OVER (PARTITION BY stream_name ORDER BY hour_start) AS watermark
FROM (
    SELECT 'calls' AS stream_name, date_trunc('hour', proc_time) AS hour_start,
           event_time - INTERVAL 10 SECOND AS reached
    FROM json_calls
    UNION ALL
    SELECT 'orders', date_trunc('hour', arrived_at), epoch_ms(order_time) + INTERVAL 8 HOUR
    FROM decoded_orders WHERE problem IS DISTINCT FROM 'not_json'
)
GROUP BY stream_name, hour_start
