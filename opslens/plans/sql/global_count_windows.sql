SELECT (call_no - 1) // 100 + 1 AS block_no, arg_min(record_id, call_no) AS first_record_id,
       arg_max(record_id, call_no) AS last_record_id, avg(response_ms) AS avg_time,
       count(*) FILTER (is_fail) AS fail_count, count(*) FILTER (is_timeout) AS timeout_count
FROM (SELECT *, row_number() OVER (ORDER BY arrived_at, record_id) AS call_no FROM api_lines)
GROUP BY 1
HAVING count(*) = 100
