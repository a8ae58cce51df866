SELECT day_text AS log_day, concat_ws('-', w, c, m) AS wcm, bucket, count(*) AS line_count
FROM api_lines
WHERE day_text IS NOT NULL
GROUP BY 1, 2, 3
