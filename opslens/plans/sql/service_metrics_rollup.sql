WITH placed AS (
    SELECT *, unnest(['hour', 'day']) AS grain,
           count(*) OVER (PARTITION BY w, minute_start) AS minute_calls
    FROM api_calls
)
SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS period_start, w AS service,
       count(*) AS call_count, avg(response_ms) AS avg_time,
       count(*) FILTER (is_fail) AS fail_count, count(*) FILTER (is_timeout) AS timeout_count,
       max(minute_calls) AS peak_minute_calls
FROM placed
GROUP BY ALL
