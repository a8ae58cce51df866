SELECT day_text AS log_day, host_class, count(*) AS line_count FROM api_host_classes GROUP BY ALL
