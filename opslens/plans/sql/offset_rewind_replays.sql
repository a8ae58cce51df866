SELECT consumer_group, record_id, api_log.shard, api_log.shard_pos, count(*) AS replay_count,
       min(committed_at) AS first_rewind_at, api_log.shard_pos >= next_pos AS is_pending,
       day_text AS counter_day
FROM (
    SELECT consumer_group, shard, committed_at, next_pos AS from_pos,
           lag(next_pos) OVER (PARTITION BY consumer_group, shard
                               ORDER BY committed_at, commit_id) AS until_pos
    FROM offset_commits
) rewinds
JOIN latest_commits USING (consumer_group, shard)
JOIN api_log ON api_log.shard = rewinds.shard AND shard_pos >= from_pos AND shard_pos < until_pos
LEFT JOIN (SELECT record_id, day_text FROM api_lines) USING (record_id)
GROUP BY ALL
