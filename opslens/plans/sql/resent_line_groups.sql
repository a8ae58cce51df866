SELECT first(record_id ORDER BY arrived_at, record_id) AS first_record_id,
       upper(md5(line)) AS fingerprint, count(*) AS copies,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM api_log
WHERE regexp_matches(line, '[^ \t\r\n]')
GROUP BY line
HAVING count(*) > 1
