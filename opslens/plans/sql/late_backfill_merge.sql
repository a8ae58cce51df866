SELECT minute_start AS window_start, wcm, count(*) AS call_count,
       count(*) FILTER (is_fail) AS fail_count,
       count(*) FILTER (arrived_at >= minute_start + INTERVAL 65 SECOND) AS backfilled_count,
       CASE backfilled_count WHEN call_count THEN 'inserted' WHEN 0 THEN 'kept' ELSE 'updated' END
           AS action
FROM api_calls
GROUP BY 1, 2
