SELECT strftime(window_start, '%Y-%m-%d %H:%M') AS from_time,
       strftime(window_end, '%Y-%m-%d %H:%M') AS end_time,
       wcm, call_count AS total_count, avg_time, fail_count, timeout_count AS over_time_count
FROM api_minutes
WHERE is_closed
