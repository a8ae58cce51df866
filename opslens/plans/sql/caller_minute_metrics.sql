SELECT minute_start AS window_start, coalesce(fields['f'], 'f') || ',' || wcm AS fwcm,
       count(*) AS call_count, avg(response_ms) AS avg_time,
       count(*) FILTER (is_fail) AS fail_count, count(*) FILTER (is_timeout) AS timeout_count
FROM api_calls
WHERE minute_start + INTERVAL 1 MINUTE <= final_watermark
GROUP BY ALL
