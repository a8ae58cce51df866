SELECT day_text AS log_day, scope, subject, outcome, count(*) AS line_count
FROM (SELECT day_text, outcome, unnest(['all', 'service', 'endpoint']) AS scope,
             unnest(['', w, concat_ws('-', w, c, m)]) AS subject
      FROM api_lines)
WHERE day_text IS NOT NULL
GROUP BY ALL
