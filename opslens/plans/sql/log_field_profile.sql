SELECT log_name, name AS field_name, count(*) AS line_count,
       count(*) FILTER (value = name) AS bare_count, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length
FROM (SELECT 'api_log' AS log_name, * FROM api_fields
      UNION ALL
      SELECT 'app_log', * FROM app_fields)
GROUP BY ALL
