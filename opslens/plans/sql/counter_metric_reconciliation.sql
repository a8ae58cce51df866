SELECT event_time::DATE AS log_day, w AS service,
       count(*) FILTER (is_fail) AS metric_fails,
       count(*) FILTER (outcome = 'fail') AS counter_fails,
       count(*) FILTER (is_timeout) AS metric_slow,
       count(*) FILTER (whole_ms < 0 OR whole_ms >= 5000) AS counter_slow
FROM api_calls
GROUP BY 1, 2
HAVING metric_fails <> counter_fails OR metric_slow <> counter_slow
