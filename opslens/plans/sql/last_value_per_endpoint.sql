SELECT wcm, record_id, arrived_at, line
FROM api_lines
QUALIFY row_number() OVER (PARTITION BY wcm ORDER BY arrived_at DESC, record_id DESC) = 1
