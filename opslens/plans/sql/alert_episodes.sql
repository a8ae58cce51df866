SELECT wcm, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS minute_count, sum(call_count)::BIGINT AS call_count,
       sum(fail_count)::BIGINT AS fail_count, sum(timeout_count)::BIGINT AS timeout_count
FROM (SELECT *, window_start
                - to_minutes(row_number() OVER (PARTITION BY wcm ORDER BY window_start)) AS episode
      FROM api_minutes
      WHERE alert_reason IS NOT NULL)
GROUP BY wcm, episode
