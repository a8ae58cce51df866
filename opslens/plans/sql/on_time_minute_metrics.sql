SELECT minute_start AS window_start, wcm, count(*) FILTER (NOT is_late) AS call_count,
       count(*) FILTER (is_fail AND NOT is_late) AS fail_count,
       count(*) FILTER (is_late) AS dropped_count
FROM api_lateness
GROUP BY ALL
