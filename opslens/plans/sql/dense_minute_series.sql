WITH minutes AS (
    SELECT unnest(range(day::TIMESTAMP, day + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS minute_start
    FROM (SELECT DISTINCT event_time::DATE AS day FROM api_calls)
)
SELECT minute_start, count(record_id) AS call_count, count(*) FILTER (is_fail) AS fail_count
FROM minutes LEFT JOIN api_calls USING (minute_start)
GROUP BY minute_start
