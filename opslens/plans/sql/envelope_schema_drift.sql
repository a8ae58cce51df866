SELECT out_topic, key_list, count(*) AS record_count,
       count(*) FILTER (len(items) < len(names)) AS short_count,
       count(*) FILTER (len(items) > len(names)) AS surplus_count,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       row_number() OVER (PARTITION BY out_topic ORDER BY count(*) DESC, key_list) = 1 AS is_main
FROM envelopes
WHERE names IS NOT NULL AND items IS NOT NULL
GROUP BY out_topic, key_list
