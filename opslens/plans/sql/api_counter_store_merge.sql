SELECT counter_name, count(*) AS counter_value
FROM (SELECT unnest(['api_' || outcome || '-' || day_text,
                     concat_ws('-', w, outcome, day_text),
                     concat_ws('-', w, c, m, outcome, day_text),
                     concat_ws('-', w, c, m, day_text, bucket)]) AS counter_name
      FROM api_lines
      WHERE day_text IS NOT NULL
      UNION ALL
      SELECT concat_ws('-', 'api', host_class, day_text) FROM api_host_classes)
GROUP BY ALL
