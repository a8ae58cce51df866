SELECT record_id, shard, shard_pos, line
FROM api_log
LEFT JOIN (SELECT * FROM latest_commits WHERE consumer_group = 'monitor') USING (shard)
WHERE next_pos IS NULL OR shard_pos >= next_pos
