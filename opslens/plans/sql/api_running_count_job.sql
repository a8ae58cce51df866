SELECT record_id, endpoint AS wcm,
       row_number() OVER (PARTITION BY endpoint ORDER BY arrived_at, record_id) AS running_count
FROM (SELECT *, concat_ws('-', w, c, m) AS endpoint FROM api_lines)
