-- The class of each API log entry whose host matches a rule.
SELECT record_id, day_text, arg_min(host_class, rule_no) AS host_class
FROM api_lines JOIN host_classes ON starts_with(hostname, host_prefix)
WHERE day_text IS NOT NULL
GROUP BY ALL
