SELECT consumer_group, group_shards.shard, next_pos, count(record_id) AS unread_count,
       min(arrived_at) AS oldest_unread
FROM group_shards
LEFT JOIN api_log ON api_log.shard = group_shards.shard AND shard_pos >= coalesce(next_pos, first_pos)
GROUP BY ALL
