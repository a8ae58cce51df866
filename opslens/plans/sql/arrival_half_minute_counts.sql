SELECT time_bucket(INTERVAL 30 SECOND, arrived_at) + INTERVAL 30 SECOND AS process_time, wcm,
       count(*) AS call_count, count(*) FILTER (is_fail) AS fail_count
FROM api_lines
GROUP BY ALL
