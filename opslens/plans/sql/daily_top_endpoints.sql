SELECT event_time::DATE AS log_day, measure,
       (row_number() OVER (PARTITION BY log_day, measure ORDER BY count(*) DESC, wcm))::INT
           AS place,
       wcm, count(*) AS line_count
FROM (SELECT *, unnest(['calls', 'failures', 'timeouts']) AS measure,
             unnest([true, is_fail, is_timeout]) AS counts
      FROM api_calls)
WHERE counts
GROUP BY log_day, measure, wcm
QUALIFY place <= 3
